"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Select *seeds*: the word 5-grams with the lowest hash in a window of ten (minimisers), so
   identical spans have identical seeds regardless of position.
2. Join each seed to its first occurrence in the corpus. A passage shared by a million documents
   then produces a million matches rather than all pairs.
3. Chain a document's matches with each source collinearly, with gap costs.
4. Align each chain with the corresponding span of the source.
5. Compare all windows exactly wherever shared seeds are dense but nothing was aligned, because
   a passage's seeds may have matched fragments in documents earlier than its true source.
6. Run ``passage_search`` on the rest, using every seed and every earlier occurrence. The steps above
   find most duplicates cheaply, but miss edited ones whose minimisers changed or matched elsewhere.

Afterwards no run of ``min_words`` words is left intact in two documents. Words are split on ASCII
whitespace and compared by hash, ignoring ASCII case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.chaining import Match, align, collinear_chains
from wardpulse.llm.corpus import (
    Columns,
    select_keyed_texts,
    join_on_document_key,
    map_batches,
    map_texts,
    slices,
)
from wardpulse.llm.passage_search import PASSAGE, WORD_TYPE, find_remaining_passages
from wardpulse.llm.shuffles import salted_lookup_join, salted_join, materialize
from wardpulse.llm.words import (
    to_binary_array,
    to_list_array,
    hash_ngrams,
    arrays_to_list_array,
    run_start_mask,
    tokenize,
)
from wardpulse.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for a repeated passage, and seed settings for the cheap initial search.

    Attributes:
        min_words: minimum passage length in words.
        identity: minimum fraction of a passage's words that match the source without edits.
        seed_words: seed length in words.
        seed_spacing: minimiser window size. Every run of this many positions contains a seed.
    """

    min_words: int = 50
    identity: float = 0.8
    seed_words: int = 5
    seed_spacing: int = 10

    def __post_init__(self) -> None:
        if self.seed_words < 3 or self.seed_spacing < 1 or not 0 < self.identity <= 1:
            raise ValueError(
                "Seeds need three words and a spacing, and identity must be a share."
            )
        if self.min_words < self.seeded_words:
            raise ValueError("min_words must be at least seed_words + seed_spacing - 1")

    @property
    def seeded_words(self) -> int:
        """Length at which identical spans are guaranteed to share a seed."""
        return self.seed_words + self.seed_spacing - 1

    @property
    def margin_words(self) -> int:
        """Number of words to align beyond a chain's outermost seeds."""
        return 2 * self.min_words


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``passages`` for documents that repeat an earlier one.

    A passage has a ``first_word`` (zero-based), an ``end_word`` (exclusive), the ``source_id`` of
    the document it repeats, and the ``edits`` between them. Passages are sorted and may overlap.

    Earlier means a smaller id. Repeats within one document, or between rows with the same id, do
    not count. Rows without an id or a text are ignored, both as duplicates and as sources.
    """
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    initial_passages = _find_initial_passages(texts, rule)
    return materialize(
        find_remaining_passages(
            _hash_text_words(texts), initial_passages, rule.min_words, rule.identity
        )
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("passage")).alias("passages"))
    )


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from each row's ``text``.

    Keeps all rows and columns, and adds or replaces ``passages`` and ``n_removed_words``. Texts with
    no repeated passage, including null and empty ones, are unchanged. Each removal keeps the
    whitespace from one side of the passage. Duplicate rows get identical results.
    """

    @F.arrow_udf("struct<text: string, n_words: long>")
    def remove_passages_udf(texts: pa.Array, passages: pa.Array) -> pa.Array:
        chunks = slices(
            [pa.record_batch({"text": texts.fill_null(""), "passages": passages})]
        )
        return pa.concat_arrays(
            [_remove_passages(chunk["text"], chunk["passages"]) for chunk in chunks]
        )

    # Otherwise a downstream filter would get its own copy of the UDF, with its own Python workers.
    remove_passages_udf = remove_passages_udf.asNondeterministic()
    passages_col = F.col("verdicts.passages")
    joined = join_on_document_key(
        docs, find_repeated_passages(docs, rule), "left"
    ).select(
        F.struct("docs.*").alias("doc"),
        F.coalesce(passages_col, F.array()).alias("passages"),
        remove_passages_udf(
            F.when(passages_col.isNotNull(), F.col("docs.text")), passages_col
        ).alias("cut"),
    )
    deduplicated_text = F.expr("if(cut.n_words > 0, cut.text, doc.text)")
    return joined.select(
        *(
            (deduplicated_text if name == "text" else F.col("doc")[name]).alias(name)
            for name in docs.drop("passages", "n_removed_words").columns
        ),
        F.col("cut.n_words").alias("n_removed_words"),
        "passages",
    )


def _find_initial_passages(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Find each ``passage`` that is exact or aligns with its minimisers' first occurrences."""
    seeds = materialize(_compute_minimisers(texts.drop("text_hash"), rule))
    candidates = materialize(
        _find_candidate_regions(_with_first_occurrence(seeds), rule)
    )

    referenced_ids = materialize(
        candidates.selectExpr("explode(array(doc_id, source_id)) AS doc_id").distinct()
    )
    words = materialize(
        _hash_text_words(
            texts.join(broadcast_if_small(referenced_ids), "doc_id", "semi")
        ).distinct()
    )
    aligned = materialize(_align_candidates(candidates, words, rule))
    aligned_passages = aligned.select(
        "doc_id", "text_hash", F.explode("passages").alias("passage")
    )
    return materialize(
        aligned_passages.union(_find_repeated_windows(aligned.drop("passages"), rule))
    )


def _compute_minimisers(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Compute the ``hashes`` and positions (``places``) of each text's minimisers, keeping ties."""

    def select_minimisers(texts: pa.Array) -> Columns:
        words = tokenize(texts, lower=True)
        ngram_hashes = hash_ngrams(words.hashes(), rule.seed_words).view(np.int64)
        rolling_min = _rolling_extreme(ngram_hashes, rule.seed_spacing, np.minimum)
        is_minimiser = (
            ngram_hashes
            == _rolling_extreme(rolling_min[::-1], rule.seed_spacing, np.maximum)[::-1]
        )
        positions = np.flatnonzero(is_minimiser & (words.room() >= rule.seed_words))
        offsets = np.searchsorted(positions, words.bounds)
        relative_positions = positions - np.repeat(words.bounds[:-1], np.diff(offsets))
        return {
            "hashes": to_list_array(ngram_hashes[positions], offsets),
            "places": to_list_array(relative_positions, offsets),
        }

    return map_texts(texts, select_minimisers, "hashes array<long>, places array<int>")


def _rolling_extreme(
    values: np.ndarray, window_size: int, reducer: np.ufunc
) -> np.ndarray:
    """Compute a forward-looking rolling minimum or maximum over ``window_size`` values."""
    values, current_size = values.copy(), 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values[:-step] = reducer(values[:-step], values[step:])
        current_size += step
    return values


def _with_first_occurrence(rows: DataFrame) -> DataFrame:
    """Join each occurrence of a hash shared by several documents to its first occurrence."""
    occurrences = rows.select(
        *rows.drop("hashes", "places").columns,
        F.inline(F.arrays_zip("hashes", "places")).alias("hash", "place"),
    )
    first_occurrences = occurrences.groupBy("hash").agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("place", "doc_id").alias("origin"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("n_facts"),
    )
    shared_hashes = first_occurrences.filter("source_id < last_id").drop("last_id")
    return salted_join(occurrences, shared_hashes, "hash", "doc_id")


def _find_candidate_regions(anchors: DataFrame, rule: PassageRule) -> DataFrame:
    """Find each document's candidate regions: seed chains and dense spans of shared seeds.

    ``matches`` lists the start, origin and length of each. Dense spans have a null ``source_id``.
    """

    def build_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            doc_ids = (
                batch["doc_id"]
                .take(pc.list_parent_indices(batch["anchors"]))
                .to_numpy()
            )
            positions, source_ids, source_positions = (
                field.to_numpy() for field in batch["anchors"].flatten().flatten()
            )
            is_repeat = source_ids < doc_ids
            candidates = [
                *_build_seed_chains(
                    doc_ids[is_repeat],
                    source_ids[is_repeat],
                    positions[is_repeat],
                    source_positions[is_repeat],
                    rule,
                ),
                *_find_dense_spans(doc_ids, positions, rule),
            ]
            if candidates:
                yield dict(
                    zip(("doc_id", "source_id", "matches"), map(list, zip(*candidates)))
                )

    anchors_by_doc = anchors.groupBy("doc_id").agg(
        F.collect_set(F.struct("place", "source_id", "origin")).alias("anchors")
    )
    schema = "doc_id long, source_id long, matches array<struct<start:int, origin:int, length:int>>"
    return map_batches(anchors_by_doc, build_candidates, schema)


def _find_runs(
    places: np.ndarray, max_gap: int, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of nearby positions per key, in key order."""
    order = np.lexsort((places, *keys[::-1]))
    is_run_start = np.diff(places[order], prepend=0) > max_gap
    for key in keys:
        is_run_start |= run_start_mask(key[order])
    return order[is_run_start], order[np.roll(is_run_start, -1)]


def _build_seed_chains(
    doc_ids: np.ndarray,
    source_ids: np.ndarray,
    places: np.ndarray,
    source_positions: np.ndarray,
    rule: PassageRule,
) -> Iterator[tuple[int, int, list[Match]]]:
    """Yield chains spanning at least a third of ``min_words``, merging nearby seeds on a diagonal."""
    first, last = _find_runs(
        places, rule.seed_spacing, doc_ids, source_ids, places - source_positions
    )
    lengths = places[last] - places[first] + rule.seed_words
    rows = np.column_stack(
        [
            doc_ids[first],
            source_ids[first],
            places[first],
            source_positions[first],
            lengths,
        ]
    )
    min_span = rule.min_words // 3
    # Matches with the same source position cannot be chained, and a repeated word produces many.
    is_pair_start = run_start_mask(doc_ids[first]) | run_start_mask(source_ids[first])
    is_candidate = (lengths >= min_span) | (
        run_start_mask(source_positions[first]) & ~is_pair_start
    )
    pair_ids = np.cumsum(is_pair_start)
    rows = rows[np.isin(pair_ids, pair_ids[is_candidate])]
    for (doc_id, source_id), group in groupby(rows.tolist(), key=lambda row: row[:2]):
        matches = [Match(*row[2:]) for row in group]
        for chain in (
            collinear_chains(matches, rule.seed_words) if matches[1:] else [matches]
        ):
            if chain[-1].end - chain[0].start >= min_span:
                yield doc_id, source_id, chain


def _find_dense_spans(
    doc_ids: np.ndarray, places: np.ndarray, rule: PassageRule
) -> Iterator[tuple[int, None, list[Match]]]:
    """Find spans that could share a run of ``min_words`` words with another document."""
    first, last = _find_runs(places, rule.seed_spacing, doc_ids)
    starts = np.maximum(places[first] - rule.seed_spacing + 1, 0)
    lengths = places[last] + rule.seeded_words - starts
    rows = np.column_stack([doc_ids[first], starts, lengths])[lengths >= rule.min_words]
    return (
        (doc_id, None, [Match(start, 0, length)])
        for doc_id, start, length in rows.tolist()
    )


def _hash_text_words(texts: DataFrame) -> DataFrame:
    def hash_words(texts: pa.Array) -> Columns:
        words = tokenize(texts, lower=True)
        return {
            "words": to_binary_array(words.hashes().astype(WORD_TYPE), words.bounds)
        }

    return map_texts(texts, hash_words, "words binary")


def _align_candidates(
    candidates: DataFrame, words: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return each text's aligned ``passages``, plus ``hashes`` and ``places`` of unmatched windows.

    Only the span around a chain is fetched from its source, however long that document is.
    """
    margin = rule.margin_words
    word_bytes = WORD_TYPE.itemsize
    last_match_sql = "element_at(matches, -1)"
    length_sql = (
        f"{last_match_sql}.origin + {last_match_sql}.length + {margin} - skipped"
    )
    chains = candidates.filter("source_id IS NOT NULL")
    candidates_by_doc = (
        salted_lookup_join(
            chains,
            words.select("doc_id", "words"),
            keys=["source_id"],
            spread_by=["doc_id"],
        )
        .withColumnRenamed("of_source_id", "words")
        .withColumn("skipped", F.expr(f"greatest(matches[0].origin - {margin}, 0)"))
        .withColumn(
            "words",
            F.expr(
                f"substr(words, {word_bytes} * skipped + 1, {word_bytes} * ({length_sql}))"
            ),
        )
        .unionByName(candidates.filter("source_id IS NULL"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("source_id", "matches", "skipped", "words")).alias(
                "leads"
            )
        )
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in slices(batches, "words"):
            rows = zip(chunk["words"].to_pylist(), chunk["leads"].to_pylist())
            passages, hashes, positions = zip(
                *(
                    _align_text_chains(words, candidates, rule)
                    for words, candidates in rows
                )
            )
            yield {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "passages": list(passages),
                "hashes": arrays_to_list_array(hashes),
                "places": arrays_to_list_array(positions),
            }

    result_fields = f"passages array<{PASSAGE}>, hashes array<long>, places array<int>"
    schema = f"doc_id long, text_hash long, {result_fields}"
    return map_batches(words.join(candidates_by_doc, "doc_id"), align_batches, schema)


def _align_text_chains(
    words: bytes, candidates: Iterable[dict], rule: PassageRule
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Align one text's chains, and hash the windows in dense spans that no passage covers."""
    hashes = np.frombuffer(words, WORD_TYPE)
    passages = []
    is_unmatched = np.zeros(len(hashes), bool)
    for candidate in candidates:
        chain, source_id = [
            Match(**match) for match in candidate["matches"]
        ], candidate["source_id"]
        if source_id is None:
            last_start = min(chain[0].end, len(hashes)) - rule.min_words
            is_unmatched[chain[0].start : max(last_start + 1, 0)] = True
            continue
        offset = max(chain[0].start - rule.margin_words, 0)
        query_words = hashes[offset : chain[-1].end + rule.margin_words].tolist()
        source_words = np.frombuffer(candidate["words"], WORD_TYPE).tolist()
        chain = [
            Match(m.start - offset, m.origin - candidate["skipped"], m.length)
            for m in chain
        ]
        for start, end, edits in align(
            query_words, source_words, chain, rule.min_words, rule.identity
        ):
            passages.append((offset + start, offset + end, source_id, edits))
    for start, end, _, _ in passages:
        is_unmatched[start : end - rule.min_words + 1] = False

    positions = np.flatnonzero(is_unmatched)
    if not len(positions):
        return passages, positions, positions
    window_hashes = hash_ngrams(
        hashes[positions[0] : positions[-1] + rule.min_words], rule.min_words
    )
    return passages, window_hashes[positions - positions[0]].view(np.int64), positions


def _find_repeated_windows(windows: DataFrame, rule: PassageRule) -> DataFrame:
    """Return a ``passage`` for each run of unmatched windows found in the same earlier document."""
    run_starts_sql = (
        "filter(places, (place, i) -> NOT get(places, i - 1) <=> place - 1)"
    )
    run_ends_sql = "filter(places, (place, i) -> NOT get(places, i + 1) <=> place + 1)"
    passage_sql = (
        f"cast(struct(one, other + {rule.min_words}, source_id, 0) AS {PASSAGE})"
    )
    return (
        _with_first_occurrence(windows)
        .filter("source_id < doc_id")
        .groupBy("doc_id", "text_hash", "source_id")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
        .selectExpr(
            "doc_id",
            "text_hash",
            f"explode(zip_with({run_starts_sql}, {run_ends_sql}, (one, other) -> {passage_sql})) AS passage",
        )
    )


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    words, results = tokenize(texts), []
    rows = zip(
        words.by_text(words.starts), words.by_text(words.ends), passages.to_pylist()
    )
    for text_index, (starts, ends, text_passages) in enumerate(rows):
        is_removed = np.zeros(len(starts), bool)
        for passage in text_passages or ():
            is_removed[passage["first_word"] : passage["end_word"]] = True
        fragments = []
        cursor = words.origins[text_index]
        text_end = words.origins[text_index + 1] - 1
        boundaries = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            if text_passages
            else []
        )
        for first, end in zip(boundaries[::2], boundaries[1::2]):
            fragments.append(words.data[cursor : ends[first - 1]] if first else b"")
            cursor = starts[end] if end < len(starts) else text_end
            if first and end < len(starts):
                space_before = words.data[ends[first - 1] : starts[first]]
                space_after = words.data[ends[end - 1] : cursor]
                fragments.append(
                    max(space_before, space_after, key=lambda space: space.count(b"\n"))
                )
        results.append(
            (
                (b"".join(fragments) + words.data[cursor:text_end]).decode(),
                int(is_removed.sum()),
            )
        )
    return pa.array(results, pa.struct({"text": pa.string(), "n_words": pa.int64()}))
