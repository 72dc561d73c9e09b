"""Byte-level BPE as a tree reduction, with the results of the ``tiktoken`` library.

Encodings form a monoid: the encoding of a string is the join of the encodings of its halves. A
join encodes a window around the seam again, and widens it until the tokens just outside provably
stay as they are. A token sequence is the encoding of its bytes exactly if each two neighbours are
the encoding of theirs (Berglund and van der Merwe, 2023). Neighbours inside the window have just
been encoded together and those outside come from a half, so only the pair at each edge is tested.

Halves and seams recur far more often than words do, so a task remembers them, and encodes most new
words by looking up their parts. No row is shuffled.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.corpus import Columns, select_keyed_texts, map_batches, slices
from wardpulse.llm.words import (
    to_binary_array,
    arrays_to_list_array,
    lengths_to_offsets,
)

# Contractions, then letters, digits or other signs with one leading space, then white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. ``regex`` knows them and ``tiktoken`` does not, so they
# are split as other signs.
_NEWLY_ASSIGNED = re.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)
_BEYOND_LATIN = re.compile("[^\\x00-\u0557]")

_LEAF_BYTES = 4
_LEAF_IDS = 16_384
_MAX_CACHE_SIZE = 600_000

TokenIds = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """A ``.tiktoken`` file: on each line a token in base 64 and its rank, which is its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    *,
    decode_again: bool = False,
) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text, each match of ``pattern`` encoded by itself.

    There are no special tokens. A null or empty text has no ids. Each row gives one row, also if it
    is repeated or has no id. Among merges of equal rank the leftmost comes first. ``decode_again``
    adds the bytes ``decoded`` from the ids in the same task, for auditing a vocabulary.
    """
    if any(bytes([code]) not in ranks for code in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    shared = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = TreeEncoder(shared.value, pattern)
        decoder = TreeDecoder(shared.value)
        try:
            for part in slices(batches):
                ids = arrays_to_list_array(
                    [encoder.encode(text) for text in part["text"].to_pylist()]
                )
                decoded = decoder.decode(ids) if decode_again else None
                yield {"doc_id": part["doc_id"], "ids": ids, "decoded": decoded}
        finally:
            encoder.forget()

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    return map_batches(select_keyed_texts(docs).drop("text_hash"), encode, schema)


def decode_ids(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """``doc_id`` and the bytes ``decoded`` from each row's ``ids``.

    A null list gives no bytes. An id that is null or not in the vocabulary gives U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(dict(ranks))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decoder = TreeDecoder(shared.value)
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "decoded": decoder.decode(batch["ids"])}

    ids = F.coalesce(F.col("ids").try_cast("array<int>"), F.array()).alias("ids")
    rows = encoded.select(F.col("doc_id").cast("long"), ids)
    return map_batches(rows, decode, "doc_id long, decoded binary")


class _BoundedCache(dict):
    """The results of a function, forgotten all at once when there are too many."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        value = self._compute(key)
        if len(key) <= 64:
            self[key] = value
        return value


class TreeEncoder:
    """Encodes the texts of one task."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._spelling = {rank: token for token, rank in ranks.items()}.__getitem__
        self._pattern = regex.compile(pattern)
        self._matches = _BoundedCache(self._encode_match)
        self._halves = _BoundedCache(self._reduce)
        self._seams = _BoundedCache(
            lambda ids: self._merge(b"".join(map(self._spelling, ids)))
        )

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        return np.frombuffer(
            b"".join(map(self._matches.__getitem__, self._split(text))), np.int32
        )

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """The encoding of two strings put together, from the encoding of each."""
        back = ahead = 1
        while True:
            window = self._seams[left[-back:] + right[:ahead]]
            left_holds = back >= len(left) or self._stay_apart(
                left[-back - 1], window[0]
            )
            right_holds = ahead >= len(right) or self._stay_apart(
                window[-1], right[ahead]
            )
            if left_holds and right_holds:
                return left[:-back] + window + right[ahead:]
            if not left_holds:
                back *= 2
            if not right_holds:
                ahead *= 2

    def forget(self) -> None:
        """Free what has been remembered, since the process goes on to other tasks."""
        for memory in (self._matches, self._halves, self._seams):
            memory.clear()

    def _stay_apart(self, *neighbours: int) -> bool:
        return self._seams[neighbours] == neighbours

    def _split(self, text: str) -> list[str]:
        if not _BEYOND_LATIN.search(text) or not _NEWLY_ASSIGNED.search(text):
            return self._pattern.findall(text)
        masked = _NEWLY_ASSIGNED.sub("\N{REPLACEMENT CHARACTER}", text)
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _encode_match(self, match: str) -> bytes:
        data = match.encode()
        # A match that is a token is that token, even if no chain of merges leads to it.
        whole = self._ranks.get(data)
        return array("i", self._reduce(data) if whole is None else (whole,)).tobytes()

    def _reduce(self, data: bytes) -> TokenIds:
        if len(data) <= _LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def _merge(self, data: bytes) -> TokenIds:
        """Plain BPE: keep merging the two neighbours that spell the token of lowest rank."""
        size, rank_of = len(data), self._ranks.get
        end_of = list(range(1, size + 1))
        start_before = list(range(-1, size))
        merges = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := rank_of(data[start : start + 2])) is not None
        ]
        heapify(merges)
        while merges:
            _, start, middle, end = heappop(merges)
            if end_of[start] != middle or end_of[middle] != end:
                continue
            end_of[start], end_of[middle], start_before[end] = end, 0, start
            if start and (rank := rank_of(data[start_before[start] : end])) is not None:
                heappush(merges, (rank, start_before[start], start, end))
            if end < size and (rank := rank_of(data[start : end_of[end]])) is not None:
                heappush(merges, (rank, start, end, end_of[end]))
        return tuple(
            [rank_of(data[start:end]) for start, end in enumerate(end_of) if end]
        )


class TreeDecoder:
    """Decodes the id lists of one task."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())
        self._lengths = np.array([len(token) for token in tokens], np.int32)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        unknown = len(self._tokens) - 1
        ids = np.where((ids < 0) | (ids > unknown), unknown, ids)
        firsts = lists.offsets.to_numpy()
        offsets = lengths_to_offsets(self._lengths[ids])[firsts - firsts[0]]
        return to_binary_array(np.frombuffer(self._reduce(ids), np.uint8), offsets)

    def _reduce(self, ids: np.ndarray) -> bytes:
        if len(ids) > _LEAF_IDS:
            middle = len(ids) // 2
            return self._reduce(ids[:middle]) + self._reduce(ids[middle:])
        spelled = self._tokens.take(ids)
        return spelled.buffers()[2].slice(0, spelled.total_values_length).to_pybytes()
