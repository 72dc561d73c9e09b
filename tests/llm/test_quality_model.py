"""Tests for the positive-unlabelled quality classifier, evaluated on held-out labels."""

import zlib

import numpy as np
import pandas as pd
import pytest

from tests.builders import table, to_sorted_tuples
from tests.llm.texts import documents, text, with_edge_case_rows
from wardpulse.llm import queries
from wardpulse.llm.quality_model import (
    N_FEATURES,
    fit_positive_unlabelled,
    filter_by_classifier,
    score_quality,
)


@pytest.mark.parametrize("prior", [0.3, 0.8, 1.0])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(20_000) < prior
    features = rng.normal(0.3, 0.05, (len(is_positive), N_FEATURES))
    features[:, 0] = 1
    features[~is_positive, rng.integers(1, 4, (~is_positive).sum())] += 0.6
    roles = is_positive * rng.choice([0, 0, 1, 2], len(is_positive))

    model = fit_positive_unlabelled(lambda fn: fn(features, roles), len(is_positive))
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert ((features @ model.weights >= 0) == is_positive).mean() > 0.99


def test_query_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores = (
        queries.quality_scores(spark, medium_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(i).encode()) % 3 == 1 for i in scores.index
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )

    labels = pd.read_parquet(f"{medium_dir}/labels.parquet").join(scores, "doc_id")
    holdout = labels[labels.held_out]
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9

    labels.loc[labels.held_out, "quality"] ^= 1
    labels[["doc_id", "quality", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    rerun_scores = dict(
        to_sorted_tuples(
            queries.quality_scores(spark, str(tmp_path)), "doc_id", "score"
        )
    )
    assert rerun_scores == pytest.approx(scores.score.to_dict())


def test_scores_edge_case_rows_and_filters_out_junk(spark):
    junk = [text(80, n).replace(" ", "$$$ ") for n in range(40)]
    rows = with_edge_case_rows(
        [*(text(60 + n, n) for n in range(200)), *junk, text(50_000, "long")]
    )
    docs = documents(spark, rows)
    trusted = table(spark, [(n,) for n in [None, 2, *range(2, 200, 2)]], "doc_id long")
    scores = score_quality(docs, trusted).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)

    filtered = filter_by_classifier(docs, trusted)
    assert filtered.columns == docs.columns
    assert {
        doc_id
        for (doc_id,) in to_sorted_tuples(filtered.where("doc_id < 240"), "doc_id")
    } == set(range(200))


@pytest.mark.parametrize("trusted", [[], [(1,)]])
def test_accepts_all_documents_when_too_few_are_trusted(spark, trusted):
    docs = documents(spark, {1: "one", 2: None})
    trusted = table(spark, trusted, "doc_id long")
    assert to_sorted_tuples(score_quality(docs, trusted), "doc_id", "predicted") == [
        (1, 1),
        (2, 1),
    ]
    assert score_quality(docs.limit(0), trusted).collect() == []
