"""Score toxicity by category using a classifier chain over word and prefix features.

Spark counts every feature in a bounded sample of labelled texts and selects those significantly
associated with a category. Only the selected features are collected to fit the chain. Features are
binary, so a slur has the same weight in a long text as in a short one. Scoring is a single pass
over each full text and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.classifier_chain import (
    SparseBinaryMatrix,
    predict_chain_probabilities,
    fit_chain,
)
from wardpulse.llm.corpus import (
    Columns,
    select_keyed_texts,
    map_texts,
    text_hash,
    text_or_empty,
)
from wardpulse.llm.shuffles import materialize
from wardpulse.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    find,
    arrays_to_list_array,
    run_start_mask,
    sorted_unique,
    tokenize,
)

# Keywords used to assign a category to texts that annotators labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": ("clown", "dumb", "fool", "idiot", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

SAMPLE_ROWS = 20_000
MAX_FEATURES = 4_096

_NUM_FOLDS = 5
_PREFIX_LENGTHS = (4, 5, 6, 7)
# Minimum ratio of a feature's frequency within a category to its frequency outside it.
_MIN_LIFT = 4
# At 2, no feature would pass by chance. This lower value admits rarer words at the cost of a few
# harmless false positives.
_SIGNIFICANCE_FACTOR = 1.2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: ``categories`` in chain order, sorted ``features`` hashes and weights."""

    categories: tuple[str, ...]
    features: np.ndarray
    chain: list[np.ndarray]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the ``text`` and labels for up to ``rows`` labelled IDs, sampled by ID hash.

    Every column of ``labels`` except ``doc_id`` is a 0/1 label. Duplicate IDs take the maximum.
    """
    label_cols = labels.drop("doc_id").columns
    sampled_labels = (
        labels.dropna(subset="doc_id")
        .dropna(how="all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*(F.max(F.col(name).cast("int")).alias(name) for name in label_cols))
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows)
    )
    return (
        select_keyed_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", *label_cols)
    )


def with_keyword_labels(
    examples: DataFrame,
    category_keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Derive category labels from ``toxic``: 1 if the text is toxic and has a category keyword."""
    words = F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]+")
    return examples.withColumns(
        {
            category: F.when(
                F.col("toxic") > 0,
                F.arrays_overlap(words, F.lit(list(keywords))).cast("int"),
            ).otherwise(F.col("toxic"))
            for category, keywords in category_keywords.items()
        }
    )


def fit_toxicity(
    examples: DataFrame,
    categories: Sequence[str],
    rows: int = SAMPLE_ROWS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a classifier chain on ``text`` and one 0/1 label column per category.

    The last category is the overall toxicity label. At most ``rows`` distinct texts and
    ``max_features`` features are collected to the driver. Texts are deduplicated, keeping the
    maximum of each label. A null label excludes the row from that category only. With no labels at
    all, every probability is 0.5.
    """
    if not categories:
        raise ValueError("There must be a category.")

    def featurize_batch(texts: pa.Array) -> Columns:
        words, features = _extract_features(texts)
        return {
            "features": arrays_to_list_array(
                [sorted_unique(f.ravel()) for f in words.by_text(features)]
            )
        }

    label_cols = [f"label_{index}" for index in range(len(categories))]
    texts = examples.select(
        text_hash().alias("text_hash"),
        text_or_empty().alias("text"),
        *(
            (F.col(c).cast("int") > 0).cast("int").alias(n)
            for c, n in zip(categories, label_cols)
        ),
    )
    featurized = materialize(
        map_texts(texts, featurize_batch, "features array<long>")
        .groupBy("text_hash")
        .agg(
            F.first("features").alias("features"),
            *(F.max(name).alias(name) for name in label_cols),
        )
    )
    labels_pdf = featurized.drop("features").orderBy("text_hash").limit(rows).toPandas()
    sample = featurized.where(
        F.col("text_hash") <= max(labels_pdf["text_hash"], default=0)
    )
    features = _select_features(
        sample, {name: labels_pdf[name] for name in label_cols}, max_features
    )

    vocabulary = examples.sparkSession.createDataFrame(
        pa.table({"feature": features.view(np.int64)})
    )
    occurrences = sample.select("text_hash", F.explode("features").alias("feature"))
    occurrences = (
        occurrences.join(F.broadcast(vocabulary), "feature")
        .toArrow()
        .sort_by([("feature", "ascending")])
    )
    feature_matrix = SparseBinaryMatrix(
        np.searchsorted(labels_pdf["text_hash"], occurrences["text_hash"]),
        np.searchsorted(features, occurrences["feature"].to_numpy().view(np.uint64)),
        len(labels_pdf),
        len(features),
    )
    labels = labels_pdf[label_cols].to_numpy(float)
    folds = labels_pdf["text_hash"].to_numpy() % _NUM_FOLDS
    return ToxicityModel(
        tuple(categories), features, fit_chain(feature_matrix, labels, folds)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``p_NAME`` probability per category and a ``toxic`` flag.

    A text is toxic if the last category's probability is strictly above ``threshold``. Null or
    empty text has no features and scores like harmless text. Every input row produces one output
    row, including duplicates and rows with a null ID.
    """
    probability_cols = [f"p_{category}" for category in model.categories]

    def score_batch(texts: pa.Array) -> Columns:
        words, features = _extract_features(texts)
        match_indices, feature_indices = find(
            model.features, features.ravel().view(np.uint64)
        )
        num_features = len(model.features)
        flat_indices = sorted_unique(
            words.owners[match_indices // features.shape[1]] * num_features
            + feature_indices
        )
        feature_matrix = SparseBinaryMatrix(
            *np.divmod(flat_indices, max(num_features, 1)), len(texts), num_features
        )
        return dict(
            zip(
                probability_cols,
                predict_chain_probabilities(feature_matrix, model.chain).T.copy(),
            )
        )

    schema = ", ".join(f"`{name}` double" for name in probability_cols)
    scored = map_texts(select_keyed_texts(docs).drop("text_hash"), score_batch, schema)
    return scored.withColumn("toxic", scored[-1] > threshold)


def _extract_features(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Lowercase and tokenize the texts, then hash each word and its byte prefixes.

    A harmless word may share a prefix with a slur, but two in the same text rarely do. A prefix
    shared by different words in a text therefore produces a second feature.
    """
    words = tokenize(pc.utf8_lower(texts), NON_ALPHANUMERIC)
    hashes = words.hashes()
    text_indices = words.owners.astype(np.uint64)

    def hash_prefixes(length: int) -> np.ndarray:
        prefix_hashes = ~words.hashes(length)
        sort_keys = prefix_hashes + text_indices
        order = np.argsort(sort_keys)
        prefix_hashes[
            order[~run_start_mask(sort_keys[order]) & run_start_mask(hashes[order])]
        ] += np.uint64(1)
        return prefix_hashes

    return words, np.column_stack([hashes, *map(hash_prefixes, _PREFIX_LENGTHS)]).view(
        np.int64
    )


def _select_features(
    sample: DataFrame, labels: Mapping[str, Sequence], max_features: int
) -> np.ndarray:
    """Select the top features by G-test score in any category, correcting for multiple testing."""
    g_statistics = []
    for name, label_values in labels.items():
        num_pos, num_neg = (
            int((np.asarray(label_values, float) == value).sum()) for value in (1, 0)
        )
        if num_pos and num_neg:
            pos_hits, neg_hits = (
                f"double(count_if({name} = 1))",
                f"double(count_if({name} = 0))",
            )
            pos_rate = num_pos / (num_pos + num_neg)
            terms = (
                f"if({count} > 0, {count} * ln({count} / ({pos_hits} + {neg_hits}) / {expected}D), 0)"
                for count, expected in ((pos_hits, pos_rate), (neg_hits, 1 - pos_rate))
            )
            meets_min_lift = (
                f"{pos_hits} * {num_neg} >= {neg_hits} * {_MIN_LIFT * num_pos}"
            )
            g_statistics.append(
                F.expr(f"if({meets_min_lift}, 2 * ({' + '.join(terms)}), 0)")
            )

    num_occurrences = sample.agg(F.sum(F.size("features"))).first()[0] or 1
    selected = (
        sample.select(*labels, F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.greatest(F.lit(0), F.lit(0), *g_statistics).alias("evidence"))
        .where(F.col("evidence") > _SIGNIFICANCE_FACTOR * math.log(num_occurrences))
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.sort(
        np.array([row.feature for row in selected.collect()], np.int64).view(np.uint64)
    )
