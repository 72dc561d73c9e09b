"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily, longest piece first. If capacity remains, its shortest piece is
replaced with the best-fitting pair of unpacked pieces, provided that this leaves less unused space.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed by a single task
using only the piece lengths. A pool holds far more pieces than there are possible lengths, so
partitioning adds only about one extra sequence per pool.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.tokens import tokenize_into_pieces
from wardpulse.llm.words import lengths_to_offsets
from wardpulse.sources.scratch import materialise

SEQUENCE_TOKENS = 2048
POOL_PIECES = 200_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Split documents into token ID pieces with ``tokenize_into_pieces``, then ``pack_pieces``."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Every row is packed independently, including duplicates; rows of equal length are assigned in
    input order. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are
    preserved. Both are null for rows whose length is null or not between 1 and ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces = materialise(
        pieces.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")
        )
    )
    n_pools = max(1, -(-indexed_pieces.count() // pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("row")
        local_sequence_ids, offsets = place(pool["length"].to_numpy(), capacity)
        sequence_ids = local_sequence_ids * n_pools + pool["pool"][0].as_py()
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        indexed_pieces.select("row", F.col("piece.length").cast("long").alias("length"))
        .filter(F.col("length").between(1, capacity))
        .withColumn("pool", F.pmod(F.xxhash64("row"), F.lit(n_pools)))
        .groupBy("pool")
        .applyInArrow(pack_pool, "row long, sequence_id long, offset long")
    )
    packed = indexed_pieces.join(assignments.hint("shuffle_hash"), "row", "left")
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with token ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence ID and in-sequence offset of each piece in a pool."""
    length_counts = np.bincount(lengths, minlength=capacity + 1)
    sorted_indices = np.argsort(lengths, kind="stable")
    cursors = lengths_to_offsets(length_counts)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    next_id = 0
    for pattern, repeats in _generate_packing_patterns(length_counts, capacity):
        for length, offset in zip(pattern, lengths_to_offsets(pattern)):
            indices = sorted_indices[cursors[length] : cursors[length] + repeats]
            sequence_ids[indices], offsets[indices] = (
                np.arange(next_id, next_id + repeats),
                offset,
            )
            cursors[length] += repeats
        next_id += repeats
    return sequence_ids, offsets


def _generate_packing_patterns(
    length_counts: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield (piece lengths in a sequence, repeat count) until the length histogram is exhausted."""
    while available_lengths := np.flatnonzero(length_counts).tolist():
        pattern = _fill_greedily(length_counts, available_lengths, capacity)
        free_space = capacity - sum(pattern)
        # Never swap out the longest piece, since it needs a sequence regardless.
        if free_space and len(pattern) > 1:
            unpacked_counts = length_counts - np.bincount(
                pattern, minlength=len(length_counts)
            )
            pair = _find_best_fit_pair(unpacked_counts, free_space + pattern[-1])
            if sum(pair) > pattern[-1]:
                pattern[-1:] = pair
        repeats = min(
            length_counts[length] // count for length, count in Counter(pattern).items()
        )
        length_counts = length_counts - repeats * np.bincount(
            pattern, minlength=len(length_counts)
        )
        yield pattern, repeats


def _fill_greedily(
    length_counts: np.ndarray, available_lengths: list[int], free_space: int
) -> list[int]:
    pattern, index = [], len(available_lengths)
    while index := bisect_right(available_lengths, free_space, hi=index):
        index -= 1
        length = available_lengths[index]
        count = min(int(length_counts[length]), free_space // length)
        pattern += [length] * count
        free_space -= length * count
    return pattern


def _find_best_fit_pair(length_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two lengths with the largest sum that fits, or an empty list if no pair fits.

    Ties are broken by the smallest difference between the two lengths.
    """
    lengths = np.flatnonzero(length_counts[:free_space])
    shorter_idx = np.arange(len(lengths))
    longer_idx = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    is_feasible = (longer_idx > shorter_idx) | (
        (longer_idx == shorter_idx) & (length_counts[lengths] > 1)
    )
    if not is_feasible.any():
        return []
    pairs = np.column_stack([lengths[longer_idx[is_feasible]], lengths[is_feasible]])[
        ::-1
    ]
    return pairs[pairs.sum(axis=1).argmax()].tolist()
