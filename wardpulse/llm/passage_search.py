"""Search text not yet covered by a passage for passages repeated from any earlier document.

Every word trigram is a seed here. An edit changes at most three of them, so 50 words with 10 edits
still share 18 seeds with their source. The *query* is the text being checked, a *source* is an
earlier text it may repeat, and a *tile* is a fixed-size chunk of either.

1. Count all seeds in the corpus. A seed's frequency *level* is the binary logarithm of its count.
2. Look up each passage by its rarest seed. A seed is joined only if, in both texts, the surrounding
   seeds of its level or above are dense enough for a passage. This stops a frequent line that is
   too short for a passage from pairing all the documents that contain it.
3. Join each remaining seed to its earlier occurrences, taking a larger fraction in each pass, and
   drop it once a passage covers it. Large duplicate clusters thus avoid an all-pairs comparison.
4. Keep only pairs that share another seed nearby, as a real passage always does. In a large corpus
   most seed matches are coincidental, and their number grows quadratically.
5. Assign each seed a bucket (``home``), identified by one of the tiles that contain it, and join
   tiles once per bucket. Texts that share a line share all its seeds, mostly in the same bucket.
6. Chain all exact matches around each candidate tile pair, and align every chain. Skip a source if
   every seed it shares there is already covered by a passage from an earlier source.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.chaining import (
    MAX_GAP_WORDS,
    Match,
    Passage,
    align,
    collinear_chains,
)
from wardpulse.llm.corpus import Columns, map_batches, slices
from wardpulse.llm.shuffles import salted_lookup_join, release_unused, materialize
from wardpulse.llm.words import (
    to_binary_array,
    to_list_array,
    hash_ngrams,
    unique_with_inverse,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sorted_unique,
)
from wardpulse.operators.joins import broadcast_if_small, lookup_join

WORD_TYPE = np.dtype("<u4")
PASSAGE = "struct<first_word: int, end_word: int, source_id: long, edits: int>"

_SEED_WORDS = 3
_WIDEST_GAP = 2 * MAX_GAP_WORDS

# Each pass covers 32 times as many sources per seed. A seed that needs just one pass counts as rare.
_LEVELS_PER_PASS = 5

# Flag bit set on a seed's level in the first document that contains it.
_FIRST = np.uint8(128)

# Work unit sizes: texts are aligned by tile, and seeds are counted by bundle and bucket.
_TILE_WORDS = 128
_BUNDLE_BYTES = 1024 * 1024
_SEEDS_PER_BUCKET = 1_000_000
_PASSAGES_PER_BATCH = 1_000

# Maximum number of 64-bit cells in the seed Bloom filter. A fuller filter has more false positives.
_SIEVE_CELLS = 4 * 1024 * 1024

# Hash bits per word used to prefilter tile pairs. Collisions only cost an extra alignment.
_WORD_BITS = 13

SeedFilter = Callable[[np.ndarray], np.ndarray]


def find_remaining_passages(
    words: DataFrame, known_passages: DataFrame, min_words: int, identity: float
) -> DataFrame:
    """Return ``known_passages`` (``doc_id``, ``text_hash``, ``passage``) plus any it is missing.

    ``words`` has the ``doc_id``, ``text_hash`` and hashed ``words`` of every text.
    """
    texts = materialize(_with_seed_levels(words, min_words, identity))
    query_seeds = materialize(
        _select_query_seeds(texts, known_passages, min_words, identity)
    )
    release_unused(words.sparkSession)
    source_seeds = materialize(
        _select_source_seeds(
            texts, min_words, identity, _build_seed_filter(query_seeds)
        )
    )
    seed_buckets = materialize(_assign_seed_buckets(source_seeds))
    source_tiles = materialize(_group_seeds_by_bucket(source_seeds, seed_buckets))

    sample_slot = "pmod(xxhash64(text), shiftleft(2L, level))"
    assigned_pass = F.expr(f"(length(bin({sample_slot})) - 1) div {_LEVELS_PER_PASS}")
    for pass_index in count():
        if query_seeds.isEmpty():
            return known_passages
        tile_pairs = materialize(
            _meetings(
                materialize(_group_seeds_by_bucket(query_seeds, seed_buckets)),
                source_tiles.filter(assigned_pass == pass_index),
            )
        )
        needs_next_pass = F.col("level") >= _LEVELS_PER_PASS * (pass_index + 1)
        query_seeds = query_seeds.filter(needs_next_pass)
        if tile_pairs.isEmpty():
            continue
        new_passages = materialize(
            _aligned_tiles(tile_pairs, texts, min_words, identity)
        )
        known_passages = known_passages.union(new_passages)
        if not (new_passages.isEmpty() or query_seeds.isEmpty()):
            pending_texts = _filter_texts_by_key(texts, query_seeds, "text")
            query_seeds = materialize(
                _select_query_seeds(
                    pending_texts, known_passages, min_words, identity
                ).filter(needs_next_pass)
            )


def _min_shared_seeds(min_words: int, identity: float) -> int:
    """Return the minimum number of seeds that a passage shares with its source."""
    return max(int(min_words * (1 - _SEED_WORDS * (1 - identity))) - _SEED_WORDS + 1, 1)


def _unpack_binary(values: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into one flat numeric array and the offset of each value in it."""
    lengths = pc.binary_length(values).to_numpy() // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(values.to_pylist()), kind), lengths_to_offsets(
        lengths
    )


def _with_seed_levels(words: DataFrame, min_words: int, identity: float) -> DataFrame:
    """Return the texts that could share a passage, adding a ``text`` key and seed ``levels``.

    Seeds are shuffled as packed arrays of four-byte hashes. Colliding seeds are counted together,
    which adds work but loses no passages, since equal seeds still have equal levels.
    """

    def bundle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in slices(batches, "words", _BUNDLE_BYTES):
            offsets = np.array([0, len(chunk)])
            yield {
                name: to_list_array(chunk[name], offsets) for name in chunk.schema.names
            }

    schema = "doc_id array<long>, text_hash array<long>, words array<binary>"
    bundles = map_batches(words, bundle_texts, schema)
    bundles = materialize(bundles.withColumn("bundle", F.monotonically_increasing_id()))
    release_unused(words.sparkSession)
    total_bytes = bundles.selectExpr(
        "sum(aggregate(words, 0L, (n, one) -> n + length(one)))"
    ).first()[0]
    n_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        (total_bytes or 0) // (WORD_TYPE.itemsize * _SEEDS_PER_BUCKET), n_partitions
    )

    def deduplicate_seeds(
        hashes: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        seeds = hash_ngrams(hashes, _SEED_WORDS) % np.uint64(n_buckets << 32)
        keys, inverse = unique_with_inverse(seeds)
        return keys, inverse, _min_id_per_group(ids, inverse, len(keys))

    def count_seeds_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for ids, _, texts, bundle_id in zip(*batch.columns):
                hashes, bounds = _unpack_binary(texts.values, WORD_TYPE)
                doc_ids = np.repeat(ids.values.to_numpy(), np.diff(bounds))
                keys, inverse, first_doc_ids = deduplicate_seeds(hashes, doc_ids)
                buckets = (keys >> np.uint64(32)).astype(np.int64)
                offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(keys))
                yield {
                    "bundle": np.full(len(offsets) - 1, bundle_id.as_py()),
                    "bucket": buckets[offsets[:-1]],
                    "keys": to_binary_array(keys.astype(WORD_TYPE), offsets),
                    "counts": to_binary_array(
                        np.bincount(inverse).astype(WORD_TYPE), offsets
                    ),
                    "firsts": to_binary_array(first_doc_ids, offsets),
                }

    def compute_bucket_levels(bucket: pa.Table) -> pa.Table:
        keys, offsets = _unpack_binary(bucket["keys"], WORD_TYPE)
        _, inverse = unique_with_inverse(keys)
        totals = np.bincount(inverse, _unpack_binary(bucket["counts"], WORD_TYPE)[0])
        first_doc_ids, _ = _unpack_binary(bucket["firsts"], np.int64)
        is_first = (
            first_doc_ids
            == _min_id_per_group(first_doc_ids, inverse, len(totals))[inverse]
        )
        levels = to_binary_array(
            np.log2(totals).astype(np.uint8)[inverse] + _FIRST * is_first, offsets
        )
        return bucket.select(["bundle", "bucket"]).append_column("levels", levels)

    def unbundle_candidate_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        min_span = _min_shared_seeds(min_words, identity) + _SEED_WORDS - 1
        for batch in batches:
            for ids, text_hashes, texts, packed_levels in zip(*batch.columns):
                hashes, bounds = _unpack_binary(texts.values, WORD_TYPE)
                text_indices = np.repeat(np.arange(len(ids)), np.diff(bounds))
                doc_ids = ids.values.to_numpy()[text_indices]
                _, inverse, first_doc_ids = deduplicate_seeds(hashes, doc_ids)
                levels = _unpack_binary(packed_levels.values, np.uint8)[0][inverse]
                levels[doc_ids > first_doc_ids[inverse]] &= ~_FIRST
                levels[
                    bounds[text_indices + 1] - np.arange(len(levels)) < _SEED_WORDS
                ] = 0
                positions = np.flatnonzero(levels & ~_FIRST)
                is_dense = _in_dense_span(
                    positions, text_indices[positions], min_span, 1 / identity - 1
                )
                candidate_indices = sorted_unique(text_indices[positions[is_dense]])
                yield {
                    "doc_id": ids.values.take(candidate_indices),
                    "text_hash": text_hashes.values.take(candidate_indices),
                    "words": texts.values.take(candidate_indices),
                    "levels": to_binary_array(levels, bounds).take(candidate_indices),
                }

    schema = "bundle long, bucket long, keys binary, counts binary, firsts binary"
    bundle_levels = materialize(
        map_batches(bundles, count_seeds_by_bucket, schema)
        .groupBy("bucket")
        .applyInArrow(compute_bucket_levels, "bundle long, bucket long, levels binary")
        .groupBy("bundle")
        .agg(
            F.expr("sort_array(collect_list(struct(bucket, levels))).levels").alias(
                "levels"
            )
        )
    )
    # The levels take one byte per word of the corpus, so they are too large to broadcast.
    joined = bundles.join(bundle_levels, "bundle").drop("bundle")
    schema = "doc_id long, text_hash long, words binary, levels binary"
    texts = map_batches(joined, unbundle_candidate_texts, schema)
    return texts.withColumn("text", F.xxhash64("doc_id", "text_hash"))


def _min_id_per_group(ids: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the smallest id in each group."""
    min_ids = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _in_dense_span(
    places: np.ndarray,
    group_ids: np.ndarray,
    min_span: int,
    edit_rate: float,
    seed_words: int = _SEED_WORDS,
) -> np.ndarray:
    """Flag seeds in a span of at least ``min_span`` words whose gaps fit within ``edit_rate``.

    A span starts and ends with a seed at one of ``places``, and has no gap too wide to align.
    """
    if not len(places):
        return np.zeros(0, bool)
    indices = np.arange(len(places))
    seed_loss_rate = seed_words * edit_rate
    steps = np.diff(places, prepend=0)
    segment_ids = np.cumsum(
        run_start_mask(group_ids) | (steps > _WIDEST_GAP + seed_words)
    )
    # A span is dense if the seed deficit grows by less than the tolerance from its start to its end.
    deficit = (1 - seed_loss_rate) * places - indices
    tolerance = seed_loss_rate * seed_words + 0.01
    deficit += segment_ids * (np.ptp(deficit) + tolerance + 1)
    suffix_min = np.minimum.accumulate(deficit[::-1])[::-1]
    span_last = np.searchsorted(suffix_min, deficit + tolerance) - 1
    span_last[places[span_last] + seed_words - places < min_span] = -1
    return np.maximum.accumulate(span_last) >= indices


def _count_unexplained_seeds(gaps: np.ndarray) -> np.ndarray:
    """Count the missing seeds before each seed, minus one if the previous gap may explain it.

    An edit needed only for the last seed of a gap can extend past a single coincidental seed match
    and also account for the first seed of the next gap.
    """
    remainders = gaps % _SEED_WORDS
    flips = np.cumsum(remainders == 1)
    carry = (flips - np.maximum.accumulate(flips * (remainders == 0))) & 1
    return np.maximum(gaps - np.append(0, carry[:-1]), 0)


def _in_possible_passage(
    places: np.ndarray,
    text_indices: np.ndarray,
    min_words: int,
    identity: float,
    *,
    in_source: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the seeds that could be in a passage, and in one they span end to end.

    The passage may share only the given seeds. Each gap between them needs a whole number of edits.
    Words that pad a span to passage length contain no seed, so a third of them count as edits too.
    With ``in_source``, allow for words that the copy may have inserted.
    """
    indices = np.arange(len(places))
    edit_rate = 1 - identity
    steps = np.diff(places, prepend=places[0] - 1)
    is_segment_start = run_start_mask(text_indices) | (
        steps > _WIDEST_GAP + _SEED_WORDS
    )
    steps[is_segment_start] = min_words
    missing_seeds = _count_unexplained_seeds(steps - 1)
    gap_edits = -(-missing_seeds // _SEED_WORDS)
    insertions = _SEED_WORDS * gap_edits - missing_seeds if in_source else 0
    lengths = np.cumsum(steps + insertions)
    edits = np.cumsum(gap_edits)

    excess = edits - edit_rate * lengths
    tolerance = edit_rate * _SEED_WORDS + 0.01
    excess += np.cumsum(is_segment_start) * (np.ptp(excess) + tolerance + 1)
    span_last = (
        np.searchsorted(np.minimum.accumulate(excess[::-1])[::-1], excess + tolerance)
        - 1
    )
    is_long = lengths[span_last] + _SEED_WORDS - lengths >= min_words
    min_span = int(identity * min_words) if in_source else min_words
    spans_passage = places[span_last] + _SEED_WORDS - places >= min_span

    window_last = (
        np.searchsorted(lengths, lengths + min_words - _SEED_WORDS, "right") - 1
    )
    intact_seeds = lengths - _SEED_WORDS * edits
    max_shared = np.maximum.accumulate(intact_seeds)[window_last] - intact_seeds + 1
    has_enough_seeds = max_shared >= _min_shared_seeds(min_words, identity)

    def mark_covered(is_start: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(is_start, last_indices, -1)) >= indices

    is_possible = mark_covered(is_long, span_last) | mark_covered(
        has_enough_seeds, window_last
    )
    return is_possible, is_possible & mark_covered(spans_passage, span_last)


def _hash_neighbouring_seeds(
    seeds: np.ndarray,
    text_indices: np.ndarray,
    places: np.ndarray,
    firsts: np.ndarray,
    min_shared: int,
) -> pa.Array:
    """Return 16-bit hashes of the seeds near each group of positions in ``places``.

    ``firsts`` marks the start of each group, and ``text_indices`` is negative for unshared seeds.
    Seeds that overlap the central seed are poor evidence, so they are excluded unless a passage
    with only ``min_shared`` seeds might have no others.
    """
    min_distance = _SEED_WORDS if min_shared >= 2 * _SEED_WORDS else 0
    distances = np.arange(min_distance, _WIDEST_GAP + 2 * _SEED_WORDS)
    neighbour_positions = np.clip(
        places[:, None] + np.append(-distances, distances), 0, len(seeds) - 1
    )
    packed_keys = ((np.cumsum(firsts) - 1) << 16)[:, None] | seeds.astype(np.uint16)[
        neighbour_positions
    ]
    packed_keys = sorted_unique(
        packed_keys[text_indices[neighbour_positions] == text_indices[places, None]]
    )
    offsets = np.searchsorted(packed_keys, np.arange(firsts.sum() + 1) << 16)
    return to_list_array(packed_keys.astype(np.int16), offsets)


def _build_seed_filter(seeds: DataFrame) -> SeedFilter:
    """Broadcast a single-hash Bloom filter of the seeds and return its membership test."""
    bitmap = np.zeros(min(seeds.count() // 2 + 1, _SIEVE_CELLS), np.int64)
    nonzero_cells = (
        seeds.groupBy(F.pmod(F.shiftright("hash", 6), F.lit(len(bitmap))).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_bitmap = seeds.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bits = broadcast_bitmap.value[(hashes >> 6) % len(broadcast_bitmap.value)]
        return ((bits >> (hashes & 63)) & 1).astype(bool)

    return might_contain


def _select_candidate_seeds(
    texts: DataFrame,
    min_words: int,
    identity: float,
    *,
    in_source: bool,
    sieve: SeedFilter | None = None,
) -> DataFrame:
    """Select, per ``tile``, the seeds outside known ``passages`` that could be a passage's rarest.

    ``spanning`` is true if that passage's seeds could span it end to end. Rare seeds are returned
    even if not, since edits may have changed the seeds at its ends. Any passage that contains a
    seed also contains one of its ``neighbours``.
    """
    covered_level = np.iinfo(np.uint8).max
    min_shared = _min_shared_seeds(min_words, identity)

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in slices(batches, "words"):
            hashes, bounds = _unpack_binary(chunk["words"], WORD_TYPE)
            levels, _ = _unpack_binary(chunk["levels"], np.uint8)
            levels = levels & ~_FIRST if in_source else levels * (levels < _FIRST)
            for offset, passages in zip(bounds, chunk["passages"].to_pylist()):
                for passage in passages or ():
                    passage_levels = levels[
                        offset + passage["first_word"] : offset + passage["end_word"]
                    ]
                    passage_levels = passage_levels[: 1 - _SEED_WORDS]
                    passage_levels[passage_levels > 0] = covered_level
            text_indices = np.repeat(np.arange(len(chunk)), np.diff(bounds))
            is_rare_candidate, is_spanning = np.zeros((2, len(levels)), bool)
            positions = np.flatnonzero(levels)
            while len(positions) and (level := levels[positions].min()) < covered_level:
                at_level = levels[positions] == level
                is_possible, in_full_span = _in_possible_passage(
                    positions,
                    text_indices[positions],
                    min_words,
                    identity,
                    in_source=in_source,
                )
                is_spanning[positions[at_level & in_full_span]] = True
                is_rare_candidate[positions[at_level & is_possible]] = (
                    level < _LEVELS_PER_PASS
                )
                positions = positions[is_possible & ~at_level]
                segment_ids = np.cumsum(
                    np.diff(positions, prepend=0) > _WIDEST_GAP + _SEED_WORDS
                )
                positions = positions[
                    np.bincount(segment_ids, levels[positions] < covered_level)[
                        segment_ids
                    ]
                    > 0
                ]
            positions = np.flatnonzero(is_rare_candidate | is_spanning)
            seeds = hash_ngrams(hashes, _SEED_WORDS).view(np.int64)
            if sieve:
                positions = positions[sieve(seeds[positions])]
            tiles = (positions - bounds[text_indices[positions]]) // _TILE_WORDS
            sort_keys = (
                is_spanning[positions],
                seeds[positions],
                tiles,
                text_indices[positions],
            )
            order = np.lexsort(sort_keys)
            is_group_start = np.any(
                [run_start_mask(key[order]) for key in sort_keys], axis=0
            )
            first_positions = positions[order[is_group_start]]
            shared_text_indices = np.where(levels, text_indices, -1)
            yield {
                "doc_id": chunk["doc_id"].take(text_indices[first_positions]),
                "text": chunk["text"].take(text_indices[first_positions]),
                "tile": tiles[order[is_group_start]],
                "hash": seeds[first_positions],
                "level": levels[first_positions].astype(np.int32),
                "spanning": is_spanning[first_positions],
                "neighbours": _hash_neighbouring_seeds(
                    seeds,
                    shared_text_indices,
                    positions[order],
                    is_group_start,
                    min_shared,
                ),
            }

    seed_schema = "hash long, level int, spanning boolean, neighbours array<short>"
    return map_batches(
        texts, select_seeds, f"doc_id long, text long, tile long, {seed_schema}"
    )


def _select_query_seeds(
    texts: DataFrame, known_passages: DataFrame, min_words: int, identity: float
) -> DataFrame:
    """Select the query-side seeds, excluding those covered by ``known_passages``."""
    covered_spans = known_passages.groupBy(
        F.xxhash64("doc_id", "text_hash").alias("text")
    ).agg(
        F.collect_set(F.struct("passage.first_word", "passage.end_word")).alias(
            "passages"
        )
    )
    texts = texts.join(broadcast_if_small(covered_spans), "text", "left")
    return _select_candidate_seeds(texts, min_words, identity, in_source=False)


def _select_source_seeds(
    texts: DataFrame, min_words: int, identity: float, sieve: SeedFilter
) -> DataFrame:
    """Select the source-side seeds, allowing a source to be shorter than a copy with insertions."""
    texts = texts.withColumn("passages", F.lit(None).cast(f"array<{PASSAGE}>"))
    return _select_candidate_seeds(
        texts, min_words, identity, in_source=True, sieve=sieve
    )


def _assign_seed_buckets(source_seeds: DataFrame) -> DataFrame:
    """Set each seed's ``home`` to a MinHash of its tiles, so seeds in the same tiles share a bucket."""
    min_hash = F.min(F.xxhash64("text", "tile", "level"))
    return source_seeds.groupBy("hash").agg(
        min_hash.alias("home"), F.count("*").alias("n_facts")
    )


def _group_seeds_by_bucket(seeds: DataFrame, seed_buckets: DataFrame) -> DataFrame:
    """Collect ``seeds`` into one row per tile, level and ``home`` bucket."""
    bucketed_seeds = lookup_join(
        seeds,
        seed_buckets,
        ["hash"],
        fact_count="n_facts",
        spread_by="text",
        store=lambda rows: rows,
    )
    return bucketed_seeds.groupBy("doc_id", "text", "tile", "level", "home").agg(
        F.collect_list(F.struct("hash", "spanning", "neighbours")).alias("seeds")
    )


def _meetings(wanted: DataFrame, holders: DataFrame) -> DataFrame:
    """Pair query tiles with earlier source tiles that share one spanning seed or three others.

    ``wanted`` is the query side and ``holders`` the source side. A seed counts only if both also
    share one of its neighbours. The comparison short-circuits once the threshold is reached.
    """
    score_sql = """aggregate(seeds, 0, (total, one) -> if(total >= 3, total,
        aggregate(source_seeds, total, (n, other) -> n + CASE
            WHEN one.hash != other.hash THEN 0
            WHEN NOT arrays_overlap(one.neighbours, other.neighbours) THEN 0
            WHEN one.spanning AND other.spanning THEN 3
            ELSE 1 END)))"""
    source_aliases = {"doc_id": "source_id", "text": "source", "tile": "source_tile"}
    return (
        holders.withColumnsRenamed({**source_aliases, "seeds": "source_seeds"})
        .join(broadcast_if_small(wanted.drop("level")), "home")
        .filter(f"source_id < doc_id AND {score_sql} > 0")
        .groupBy("text", "tile", *source_aliases.values())
        .agg(F.expr(f"sum({score_sql}) >= 3").alias("met"))
        .filter("met")
        .drop("met")
    )


def _filter_texts_by_key(
    texts: DataFrame, rows: DataFrame, key_column: str
) -> DataFrame:
    """Keep the texts whose key appears in ``key_column`` of ``rows``."""
    keys = rows.select(F.col(key_column).alias("text")).distinct()
    return texts.join(broadcast_if_small(keys), "text", "semi")


def _aligned_tiles(
    meetings: DataFrame, texts: DataFrame, min_words: int, identity: float
) -> DataFrame:
    """Align the candidate tile pairs in ``meetings`` and return a row per ``passage`` found.

    A passage longer than the margin contains a shorter one that fits in some tile's padded window.
    """
    margin = int((2 * min_words + _WIDEST_GAP) * (2 - identity))
    word_bytes = WORD_TYPE.itemsize

    def build_slice_sql(words: str, tile: str) -> str:
        start = f"greatest({tile} * {_TILE_WORDS} - {margin}, 0)"
        end = f"({tile} + 1) * {_TILE_WORDS} + {margin}"
        return f"substr({words}, int({word_bytes} * {start} + 1), int({word_bytes} * ({end} - {start})))"

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        columns = ("doc_id", "text_hash", "passage")
        passages = set()
        chunks = (
            chunk.take(
                _find_candidate_pairs(
                    chunk["ours"], chunk["theirs"], min_words, identity
                )
            )
            for chunk in slices(batches, "ours")
        )
        rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        for (doc_id, text_hash, tile, query_words), group in groupby(
            rows, key=lambda row: row[:4]
        ):
            offset = max(tile * _TILE_WORDS - margin, 0)
            source_tiles = (row[4:] for row in group)
            for start, end, edits, source_id in _find_tile_passages(
                query_words, source_tiles, min_words, identity
            ):
                passages.add(
                    (
                        doc_id,
                        text_hash,
                        (offset + start, offset + end, source_id, edits),
                    )
                )
            if len(passages) >= _PASSAGES_PER_BATCH:
                yield dict(zip(columns, map(list, zip(*passages))))
                passages = set()
        if passages:
            yield dict(zip(columns, map(list, zip(*passages))))

    # Alignment is CPU-heavy for its input size, so Spark must not coalesce it into a few tasks.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sources = _filter_texts_by_key(texts, meetings, "source").select("text", "words")
    query_tiles = (
        _filter_texts_by_key(texts, meetings, "text")
        .join(broadcast_if_small(meetings.select("text", "tile").distinct()), "text")
        .selectExpr(
            "text",
            "tile",
            "doc_id",
            "text_hash",
            f"{build_slice_sql('words', 'tile')} AS ours",
        )
    )
    pairs = (
        salted_lookup_join(
            meetings, sources.distinct(), keys=["source"], spread_by=["text", "tile"]
        )
        .selectExpr(
            "text",
            "tile",
            "source_id",
            f"{build_slice_sql('of_source', 'source_tile')} AS theirs",
        )
        .repartition(n_partitions, "text", "tile")
        .join(broadcast_if_small(materialize(query_tiles.distinct())), ["text", "tile"])
        .sortWithinPartitions("text", "tile", "source_id", "theirs")
        .select("doc_id", "text_hash", "tile", "ours", "source_id", "theirs")
    )
    return map_batches(
        pairs, align_batches, f"doc_id long, text_hash long, passage {PASSAGE}"
    )


def _find_candidate_pairs(
    ours: pa.Array, theirs: pa.Array, min_words: int, identity: float
) -> np.ndarray:
    """Return the indices of tile pairs that share enough words for a passage, ignoring order.

    No alignment crosses more than ``MAX_GAP_WORDS`` consecutive words missing from the other text.
    The source (``theirs``) is therefore split into segments at such gaps, and the words of a single
    segment must occur densely in the query (``ours``).
    """

    def pack_keys(group_ids: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (group_ids << _WORD_BITS) | (words & ((1 << _WORD_BITS) - 1))

    def find_shared_positions(
        probe_keys: np.ndarray, build_keys: np.ndarray, n_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        is_present = np.zeros(n_groups << _WORD_BITS, bool)
        is_present[build_keys] = True
        positions = np.flatnonzero(is_present[probe_keys])
        exceeds_max_gap = np.diff(positions, prepend=0) > MAX_GAP_WORDS + 1
        return positions, exceeds_max_gap | run_start_mask(
            probe_keys[positions] >> _WORD_BITS
        )

    query_words, query_bounds = _unpack_binary(ours, WORD_TYPE)
    source_words, source_bounds = _unpack_binary(theirs, WORD_TYPE)
    pair_ids = np.arange(len(ours))
    query_lengths = np.diff(query_bounds)
    source_pair_ids = np.repeat(pair_ids, np.diff(source_bounds))
    query_keys = pack_keys(np.repeat(pair_ids, query_lengths), query_words)
    source_positions, is_segment_start = find_shared_positions(
        pack_keys(source_pair_ids, source_words), query_keys, len(pair_ids)
    )

    starts = np.flatnonzero(is_segment_start)
    lengths = np.diff(starts, append=len(source_positions))
    is_long = lengths >= int(identity * min_words)
    starts = starts[is_long]
    lengths = lengths[is_long]
    segment_ids = np.arange(is_long.sum())
    segment_pair_ids = source_pair_ids[source_positions[starts]]
    query_segment_ids = np.repeat(segment_ids, query_lengths[segment_pair_ids])
    source_keys = pack_keys(
        np.repeat(segment_ids, lengths),
        source_words[source_positions[concat_ranges(starts, lengths)]],
    )
    query_keys = pack_keys(
        query_segment_ids,
        query_words[
            concat_ranges(
                query_bounds[segment_pair_ids], query_lengths[segment_pair_ids]
            )
        ],
    )
    query_positions, is_segment_start = find_shared_positions(
        query_keys, source_keys, len(segment_ids)
    )
    is_dense = _in_dense_span(
        query_positions, np.cumsum(is_segment_start), min_words, 1 - identity, 1
    )
    return sorted_unique(segment_pair_ids[query_segment_ids[query_positions[is_dense]]])


def _find_tile_passages(
    tile: bytes, holders: Iterator[tuple[int, bytes]], min_words: int, identity: float
) -> Iterator[tuple[int, int, int, int]]:
    """Align a tile with each source in ``holders``, yielding ``(start, end, edits, source_id)``."""
    query_words = np.frombuffer(tile, WORD_TYPE).tolist()
    query_unit = _find_repeating_unit(tile)
    uncovered_by_position = dict(enumerate(_iter_seeds(query_words)))
    uncovered_seeds = set(uncovered_by_position.values())
    for source_id, source_tile in holders:
        source_unit = query_unit and _find_repeating_unit(source_tile)
        if (
            not uncovered_seeds
            or source_unit
            and not _periodic_texts_can_match(
                query_unit, source_unit, min_words, identity
            )
        ):
            continue
        source_words = np.frombuffer(source_tile, WORD_TYPE).tolist()
        if uncovered_seeds.isdisjoint(_iter_seeds(source_words)):
            continue
        for passage in find_passages_between(
            query_words, source_words, min_words, identity
        ):
            yield *passage, source_id
            for position in range(passage.start, passage.end - _SEED_WORDS + 1):
                uncovered_by_position.pop(position, None)
            uncovered_seeds = set(uncovered_by_position.values())


def _iter_seeds(words: list[int]) -> Iterator[tuple[int, ...]]:
    return zip(*(words[shift:] for shift in range(_SEED_WORDS)))


def _find_repeating_unit(words: bytes) -> bytes | None:
    """Return the smallest rotation of a text's repeating unit, or None if it is not periodic."""
    word_bytes = WORD_TYPE.itemsize
    period = words.find(words[: len(words) // 2], word_bytes)
    if period < 0 or period % word_bytes or words[period:] != words[:-period]:
        return None
    return min(
        words[start:period] + words[:start] for start in range(0, period, word_bytes)
    )


@lru_cache(maxsize=65_536)
def _periodic_texts_can_match(
    ours: bytes, theirs: bytes, min_words: int, identity: float
) -> bool:
    """Check by edit distance whether two units, each repeated indefinitely, share a passage.

    Periodic texts share seeds in every period, which makes chaining very slow. The result applies
    to all their tiles. A passage of twice ``min_words`` or more contains a shorter one, so only
    shorter lengths are checked.
    """
    query_words = np.frombuffer(ours, WORD_TYPE)
    source_words = np.frombuffer(theirs * 2, WORD_TYPE)
    mismatches = source_words[:, None] != np.resize(
        query_words, len(query_words) + 2 * min_words
    )
    period = len(source_words) // 2
    positions = np.arange(len(source_words), dtype=np.int32)[:, None]
    # Edit distances, indexed by end position in two source periods and start position in the query.
    edits = np.zeros((len(source_words), len(query_words)), np.int32)
    for length in range(1, 2 * min_words):
        diagonal_costs = (
            edits[:-1] + mismatches[1:, length - 1 : length - 1 + len(query_words)]
        )
        edits += 1
        np.minimum(edits[1:], diagonal_costs, out=edits[1:])
        edits = np.minimum.accumulate(edits - positions) + positions
        edits[:period] = edits[period:]
        if length >= min_words and length - edits.min() >= identity * length - 1e-9:
            return True
    return False


def find_passages_between(
    ours: list[int], theirs: list[int], min_words: int, identity: float
) -> list[Passage]:
    """Find the passages in two short texts by chaining and aligning their shared seeds."""
    query_seeds = list(_iter_seeds(ours))
    source_seeds = list(_iter_seeds(theirs))
    if sum(map(set(source_seeds).__contains__, query_seeds)) < _min_shared_seeds(
        min_words, identity
    ):
        return []
    starts = _find_dense_shared_positions(ours, theirs, min_words, 1 - identity)
    if not starts:
        return []
    source_starts_by_seed = defaultdict(list)
    shared_words = [ours[start] for start in starts]
    for source_start in _find_dense_shared_positions(
        theirs, shared_words, int(identity * min_words), 1 / identity - 1
    ):
        if source_start < len(source_seeds):
            source_starts_by_seed[source_seeds[source_start]].append(source_start)

    matches = []
    for start in starts:
        for source_start in source_starts_by_seed.get(
            tuple(ours[start : start + _SEED_WORDS]), ()
        ):
            if start and source_start and ours[start - 1] == theirs[source_start - 1]:
                continue
            length = _SEED_WORDS
            max_length = min(len(ours) - start, len(theirs) - source_start)
            while (
                length < max_length
                and ours[start + length] == theirs[source_start + length]
            ):
                length += 1
            matches.append(Match(start, source_start, length))

    passages = []
    for chain in collinear_chains(matches, _SEED_WORDS):
        if (
            len(chain) == 1
            and chain[0].length < min_words
            and _is_isolated(ours, theirs, *chain)
        ):
            continue
        if not any(
            passage.start <= chain[0].start and chain[-1].end <= passage.end
            for passage in passages
        ):
            passages += align(ours, theirs, chain, min_words, identity)
    return passages


def _is_isolated(ours: list[int], theirs: list[int], match: Match) -> bool:
    """Return True if the texts share no nearby word on either side, so the match cannot extend."""
    window_size = _WIDEST_GAP
    words_after = ours[match.end : match.end + window_size]
    if not set(words_after).isdisjoint(
        theirs[match.origin_end : match.origin_end + window_size]
    ):
        return False
    words_before = ours[max(match.start - window_size, 0) : match.start]
    return set(words_before).isdisjoint(
        theirs[max(match.origin - window_size, 0) : match.origin]
    )


def _find_dense_shared_positions(
    ours: list[int], theirs: list[int], min_span: int, edit_rate: float
) -> list[int]:
    """Return the positions in ``ours`` of shared words that are dense enough for a passage."""
    positions = np.flatnonzero(np.fromiter(map(set(theirs).__contains__, ours), bool))
    return positions[
        _in_dense_span(positions, np.zeros_like(positions), min_span, edit_rate, 1)
    ].tolist()
