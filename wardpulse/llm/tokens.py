"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardpulse.llm.corpus import Columns, select_keyed_texts, map_batches, slices
from wardpulse.llm.words import (
    TokenizedTexts,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    tokenize,
)

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 * 1024 * 1024
_REMEMBERED_IDS = 8_000_000
_WORDS_PER_CALL = 256


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int = 0
) -> DataFrame:
    """Encode each text, append ``eos_id``, and split into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only
    ``eos_id``. Every row is encoded, including duplicates and null ids. Special token strings in
    the input are treated as plain text. The tokenizer file is only needed on the driver.
    """
    if max_length < 1:
        raise ValueError("longest must be positive")
    definition = Path(tokenizer_path).read_text("utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Workers reuse broadcast values across tasks, so storing the encoder there keeps its cache.
        encoder = broadcast_state.value.pop("encoder", None) or _Encoder(
            broadcast_state.value["definition"]
        )
        for batch in slices(batches, size=_SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_length, max_length
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": piece_indices * max_length,
                "length": piece_lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(piece_lengths)),
            }
        broadcast_state.value["encoder"] = encoder

    texts = select_keyed_texts(docs).drop("text_hash")
    return map_batches(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """Text encoder that caches token ids per distinct word if the tokenizer discards whitespace.

    The cache holds sorted 64-bit word hashes and the location of each word's ids: 30 bytes per word.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(" one \t\n two ") == self._ids("one") + self._ids(
            "two"
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offset of each text within it."""
        if not self._by_word:
            encoded = [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )

        words = tokenize(texts)
        unique_hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        self._learn(unique_hashes, words, word_indices)

        slots = np.searchsorted(self._hashes, unique_hashes)
        lengths = self._lengths[slots][inverse]
        ids = self._known_ids[concat_ranges(self._starts[slots][inverse], lengths)]
        return ids, lengths_to_offsets(lengths)[words.bounds]

    def _learn(
        self, hashes: np.ndarray, words: TokenizedTexts, word_indices: np.ndarray
    ) -> None:
        """Encode and cache new words, given sorted hashes and the index of one word per hash."""
        if len(self._known_ids) > _REMEMBERED_IDS:
            self._forget()
        slots = np.searchsorted(self._hashes, hashes)
        is_new = slots == np.searchsorted(self._hashes, hashes, side="right")
        spans = zip(
            words.starts[word_indices[is_new]].tolist(),
            words.ends[word_indices[is_new]].tolist(),
        )
        new_words = [words.data[start:end].decode() for start, end in spans]

        ids = [self._known_ids]
        lengths = np.empty(len(new_words), np.int32)
        for offset in range(0, len(new_words), _WORDS_PER_CALL):
            batch = new_words[offset : offset + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            word_ids = np.array(encoding.word_ids, np.int64)
            lengths[offset : offset + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )

        starts = len(self._known_ids) + lengths_to_offsets(lengths)[:-1]
        self._hashes = np.insert(self._hashes, slots[is_new], hashes[is_new])
        self._starts = np.insert(self._starts, slots[is_new], starts)
        self._lengths = np.insert(self._lengths, slots[is_new], lengths)
        self._known_ids = np.concatenate(ids)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._hashes, self._known_ids = np.empty(0, np.uint64), np.empty(0, ID_TYPE)
        self._starts = self._lengths = np.empty(0, np.int32)
