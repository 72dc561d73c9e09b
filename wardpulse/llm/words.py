"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes that end a word. No byte of a character beyond ASCII does.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 48
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Where the words of several texts lie in their bytes.

    Attributes:
        data: the texts in UTF-8, each followed by a space.
        origins: where each text begins in ``data``, and where the last one ends.
        starts, ends: where each word begins and ends in ``data``.
        bounds: the number of each text's first word, and the number of all words.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def by_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Cut an array with one value per word into one array per text."""
        return (values[first:last] for first, last in pairwise(self.bounds.tolist()))

    def room(self) -> np.ndarray:
        """How many words there are from each word to the end of its text, itself included."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first bytes."""
        lengths = self.ends - self.starts
        if first_bytes:
            lengths = np.minimum(lengths, first_bytes)
        eights = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def block(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            return eights[starts] & _PREFIX_MASKS[np.minimum(left, 8)]

        hashes = mix64(
            block(self.starts, lengths)
            + lengths.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        )
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - done
            hashes[longer] = mix64(
                hashes[longer] ^ block(self.starts[longer] + done, left)
            )
            longer = longer[left > 8]
        for word, start, length in zip(longer, self.starts[longer], lengths[longer]):
            hashes[word] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes


def tokenize(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Find the words of texts that are not null. ``lower`` folds A-Z only."""
    spaced = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    origins = lengths_to_offsets(pc.binary_length(spaced).to_numpy())
    data = spaced.buffers()[2].slice(0, origins[-1]).to_pybytes()
    if lower:
        data = data.lower()
    in_word = bytes(code not in separators for code in range(256))
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(in_word), bool), prepend=False)
    )
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return TokenizedTexts(data, origins, starts, ends, np.searchsorted(starts, origins))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one-to-one, with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on; the last ones cover what is left.

    Runs reach across the ends of texts. ``Words.room`` tells which of them are whole.
    """
    grams = hashes.astype(np.uint64)
    for step in range(1, min(width, len(hashes))):
        grams[:-step] *= np.uint64(_HASH_MULTIPLIER)
        grams[:-step] += hashes[step:]
    return mix64(grams)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct unsigned values in rising order, and the number of each value among them.

    Where their places fit into the same 64 bits, a plain sort does this several times faster.
    """
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 64:
        return np.unique(values, return_inverse=True)
    packed = values.astype(np.uint64) << np.uint64(bits)
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    places = packed.view(np.int64) & ((1 << bits) - 1)
    packed >>= np.uint64(bits)
    firsts = run_start_mask(packed)
    numbers = np.empty(len(values), np.int64)
    numbers[places] = np.cumsum(firsts) - 1
    return packed[firsts].astype(values.dtype, copy=False), numbers


def find(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among a few sorted ``known`` ones, and where each of them is there."""
    low_bits = np.uint64((1 << 18) - 1)
    possible = np.zeros(int(low_bits) + 1, bool)
    possible[known & low_bits] = True
    hits = np.flatnonzero(possible[(values & low_bits).view(np.int64)])
    places = np.minimum(np.searchsorted(known, values[hits]), len(known) - 1)
    real = known[places] == values[hits]
    return hits[real], places[real]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per stretch of an array, without copying."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list per stretch of an array."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def arrays_to_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    """One list per array, of which there is at least one."""
    return to_list_array(
        np.concatenate(arrays), lengths_to_offsets([len(values) for values in arrays])
    )
