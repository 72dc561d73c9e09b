"""License detection using an exact set-containment join between text blocks and templates.

Tokens are word bigrams. A block matches a template if it contains a given percentage of the
template's tokens, so rewrapped, abridged and slightly reworded notices are still detected. Blocks
are twice the length of the longest template and overlap by half, so every notice is fully
contained in at least one block.

The join follows PPJoin (Xiao et al., 2008). Tokens are sorted by ascending corpus frequency. Blocks
and templates are joined on their prefixes only, and a candidate pair is verified only if it passes
the length and positional filters: both sets need enough tokens, in total and after the join token.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.corpus import Columns, select_keyed_texts, map_texts
from wardpulse.llm.license_texts import PHRASES, TEMPLATES
from wardpulse.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    to_list_array,
    find,
    hash_ngrams,
    run_start_mask,
    sorted_unique,
    tokenize,
)
from wardpulse.sources.scratch import materialise

LabelledTexts = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class LicenseScanResult:
    """Document-level and block-level results of a license scan.

    Attributes:
        documents: One row per input row, with ``doc_id``; ``n_words``; ``n_base``, the number of
            phrase matches; ``first_word`` and ``last_word``, the zero-based start positions of the
            first and last phrase match (null if none); ``base_labels``, the phrase labels;
            ``labels``, the phrase and template labels; and ``score``, which is 1 if a phrase
            matched, otherwise the highest containment of a template match, or 0 if there is none.
        matches: One row per matching block and template, with ``doc_id``, ``block_start`` (word
            offset), ``template`` (index), ``label`` and ``containment``.
    """

    documents: DataFrame
    matches: DataFrame


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    percent: int = 80,
) -> LicenseScanResult:
    """Scan the full text of each document for labelled templates and phrases.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased.
    A null or empty text has no words and empty labels. Every input row produces one row in
    ``documents``, including duplicates and rows with a null ID. Tied templates are all reported.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    matcher = _LicenseMatcher(templates, phrases)
    features = map_texts(
        select_keyed_texts(docs).drop("text_hash"),
        matcher.read,
        "n_words long, places array<long>, phrases array<int>, "
        "blocks array<struct<block_start: long, tokens: array<int>>>",
    )
    features = materialise(features.withColumn("row", F.monotonically_increasing_id()))
    matches = _containment_join(
        features.select("row", "doc_id", F.inline("blocks")), matcher, percent
    ).withColumn("label", _lookup_label(templates, F.col("template")))

    match_summary = matches.groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("best")
    )
    phrase_labels = F.transform(
        F.array_distinct("phrases"), lambda phrase_id: _lookup_label(phrases, phrase_id)
    )
    documents = features.join(match_summary, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        _concat_distinct_labels(phrase_labels).alias("base_labels"),
        _concat_distinct_labels(
            F.concat(phrase_labels, F.coalesce("found", F.array()))
        ).alias("labels"),
        F.expr("if(size(places) > 0, 1D, coalesce(best, 0D))").alias("score"),
    )
    return LicenseScanResult(documents, matches.drop("row"))


def _containment_join(
    blocks: DataFrame, matcher: _LicenseMatcher, percent: int
) -> DataFrame:
    """Return all matching (block, template) pairs.

    The amount of data collected and broadcast is bounded by the size of the templates.
    """
    token_counts = (
        blocks.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(token_counts.collect())
    counts = [frequency.get(token, 0) for token in range(len(matcher.vocabulary))]
    token_ranks = np.argsort(np.argsort(counts, kind="stable"))

    postings = []
    for template_id, tokens in enumerate(matcher.templates):
        ranks, required_overlap = sorted(token_ranks[tokens].tolist()), -(
            -percent * len(tokens) // 100
        )
        postings += [
            (rank, template_id, required_overlap, ranks)
            for rank in ranks[: len(ranks) - required_overlap + 1]
        ]
    columns = ("rank", "template", "needed", "wanted")
    index = blocks.sparkSession.createDataFrame(
        pa.table(dict(zip(columns, zip(*postings))))
    )
    min_overlap = min(required_overlap for _, _, required_overlap, _ in postings)

    rank_lookup = F.expr(f"array({', '.join(f'{rank}L' for rank in token_ranks)})")
    block_ranks = F.sort_array(
        F.transform("tokens", lambda token: F.get(rank_lookup, token))
    )
    prefix = F.slice("held", 1, F.size("held") - min_overlap + 1)
    return (
        blocks.filter(F.size("tokens") >= min_overlap)
        .withColumn("held", block_ranks)
        .select("*", F.posexplode(prefix).alias("position", "rank"))
        .join(F.broadcast(index), "rank")
        .filter(F.size("held") - F.col("position") >= F.col("needed"))
        .withColumn("common", F.array_intersect("held", "wanted"))
        # A pair can join on several tokens; deduplicate by keeping only the first common token.
        .filter("common[0] = rank AND size(common) >= needed")
        .selectExpr(
            "row",
            "doc_id",
            "block_start",
            "template",
            "size(common) / size(wanted) AS containment",
        )
    )


class _LicenseMatcher:
    """Matches texts against hashed license templates and phrases."""

    def __init__(self, templates: LabelledTexts, phrases: LabelledTexts) -> None:
        template_hashes = [
            _tokenize(pa.array([text])).hashes() for _, text in templates
        ]
        self._phrases = [_tokenize(pa.array([text])).hashes() for _, text in phrases]
        if min(map(len, template_hashes), default=0) < 2 or not all(
            map(len, self._phrases)
        ):
            raise ValueError(
                "There must be templates, of two words or more, and no empty phrase."
            )
        bigrams = [
            sorted_unique(hash_ngrams(hashes, 2)[:-1]) for hashes in template_hashes
        ]
        self.vocabulary = sorted_unique(np.concatenate(bigrams))
        self.templates = [
            np.searchsorted(self.vocabulary, tokens) for tokens in bigrams
        ]
        self._stride = max(map(len, template_hashes))

    def read(self, texts: pa.Array) -> Columns:
        """Extract each text's word count, phrase matches and in-vocabulary tokens per block."""
        words = _tokenize(texts)
        hashes, remaining = words.hashes(), words.room()
        blocks = self._blocks(words, hashes, remaining)
        return {"n_words": words.counts, "blocks": blocks} | self._phrases_in(
            words, hashes, remaining
        )

    def _phrases_in(
        self, words: TokenizedTexts, hashes: np.ndarray, remaining: np.ndarray
    ) -> Columns:
        matches = [np.empty((0, 2), np.int64)]
        for phrase_id, phrase in enumerate(self._phrases):
            starts = np.flatnonzero(hashes == phrase[0])
            starts = starts[remaining[starts] >= len(phrase)]
            windows = hashes[starts[:, None] + np.arange(len(phrase))]
            starts = starts[(windows == phrase).all(axis=1)]
            matches.append(np.column_stack([starts, np.full_like(starts, phrase_id)]))
        starts, phrase_ids = np.unique(np.concatenate(matches), axis=0).T
        offsets = np.searchsorted(starts, words.bounds)
        positions = starts - np.repeat(words.bounds[:-1], np.diff(offsets))
        return {
            "places": to_list_array(positions, offsets),
            "phrases": to_list_array(phrase_ids.copy(), offsets),
        }

    def _blocks(
        self, words: TokenizedTexts, hashes: np.ndarray, remaining: np.ndarray
    ) -> pa.Array:
        starts, tokens = find(self.vocabulary, hash_ngrams(hashes, 2))
        starts, tokens = starts[remaining[starts] > 1], tokens[remaining[starts] > 1]
        text_starts = words.bounds[
            np.searchsorted(words.bounds, starts, side="right") - 1
        ]
        current_blocks = starts - (starts - text_starts) % self._stride
        previous_blocks = np.maximum(current_blocks - self._stride, text_starts)

        vocab_size = len(self.vocabulary)
        entries = sorted_unique(
            np.concatenate(
                [
                    previous_blocks * vocab_size + tokens,
                    current_blocks * vocab_size + tokens,
                ]
            )
        )
        run_starts = np.flatnonzero(run_start_mask(entries // vocab_size))
        block_starts = entries[run_starts] // vocab_size
        offsets = np.searchsorted(block_starts, words.bounds)
        fields = {
            "block_start": pa.array(
                block_starts - np.repeat(words.bounds[:-1], np.diff(offsets))
            ),
            "tokens": to_list_array(
                entries % vocab_size, np.append(run_starts, len(entries))
            ),
        }
        return to_list_array(
            pa.StructArray.from_arrays(fields.values(), list(fields)), offsets
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return tokenize(texts, NON_ALPHANUMERIC, lower=True)


def _lookup_label(labelled_texts: LabelledTexts, index: Column) -> Column:
    return F.get(
        F.lit([label for label, _ in labelled_texts]).cast("array<string>"),
        index.cast("int"),
    )


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
