"""Tests for the toxicity classifier chain on held-out texts. All abusive texts are synthetic."""

import numpy as np
import pytest

from tests.builders import table, to_sorted_tuples
from tests.llm.texts import documents, text, with_edge_case_rows
from wardpulse.llm import queries
from wardpulse.llm.classifier_chain import (
    SparseBinaryMatrix,
    predict_chain_probabilities,
    fit_chain,
    predict_out_of_fold,
)
from wardpulse.llm.corpus import read_corpus_table, read_documents
from wardpulse.llm.toxicity import (
    CATEGORY_KEYWORDS,
    fit_toxicity,
    sample_labelled_docs,
    score_toxicity,
    with_keyword_labels,
)

CHAIN_LABELS = [*CATEGORY_KEYWORDS, "toxic"]


def to_sparse_matrix(matrix):
    return SparseBinaryMatrix(*np.nonzero(matrix), *matrix.shape)


def test_out_of_fold_probabilities_have_no_label_leakage():
    features = to_sparse_matrix(np.eye(200))
    labels = np.arange(200) % 2.0
    folds = np.arange(200) % 5
    in_sample_probs = predict_chain_probabilities(
        features, fit_chain(features, labels[:, None], folds)
    )[:, 0]
    assert (in_sample_probs.round() == labels).all()
    assert predict_out_of_fold(
        features, np.ones((200, 1)), labels, folds
    ) == pytest.approx(0.5, abs=0.01)


def test_later_category_uses_earlier_category_predictions():
    # Feature 9 predicts the first category, but no text with it is labelled for the second.
    feature_ids = np.arange(1_000) % 20
    labels = np.column_stack(
        [feature_ids < 10, np.where(feature_ids == 9, np.nan, feature_ids < 10)]
    )
    chain = fit_chain(
        to_sparse_matrix(np.eye(20)[feature_ids, :10]), labels, np.arange(1_000) // 200
    )
    second_probs = predict_chain_probabilities(
        to_sparse_matrix(np.eye(20)[:, :10]), chain
    )[:, 1]
    assert second_probs[9] > 0.9 and second_probs[10] < 0.1


def test_classifies_held_out_texts_accurately(spark, medium_dir):
    docs = read_documents(spark, medium_dir)
    labels = read_corpus_table(spark, medium_dir, "labels")
    train_labels = labels.where("doc_id % 4 > 0").select("doc_id", "toxic")
    model = fit_toxicity(
        with_keyword_labels(sample_labelled_docs(docs, train_labels)), CHAIN_LABELS
    )
    holdout = labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS actual")
    scores = (
        score_toxicity(docs.where("lang = 'en'"), model)
        .join(holdout, "doc_id")
        .toPandas()
    )
    assert (scores.toxic == scores.actual).groupby(scores.actual).mean().min() >= 0.9


def test_query_scores_every_document(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).toPandas()
    assert list(scores.columns) == [
        "doc_id",
        "p_insult",
        "p_contempt",
        "p_toxic",
        "toxic",
    ]
    assert (
        scores.doc_id.nunique()
        == len(scores)
        == read_documents(spark, medium_dir).count()
    )
    assert 0.05 < scores.toxic.mean() < 0.2


def test_flags_single_abusive_word_at_end_of_long_text_but_not_edge_case_rows(spark):
    endings = ["", "", "", "", "", "", " you idiot", " grrblat{}"]
    rows = [
        (text(30, n) + endings[n % 8].format(n), int(n % 8 > 5)) for n in range(400)
    ]
    rows += [*rows[:9], (None, 0), ("idiot", None)]
    examples = table(spark, rows, "text string, toxic int")
    model = fit_toxicity(with_keyword_labels(examples), CHAIN_LABELS)

    rows = with_edge_case_rows(
        [text(40_000, 1), text(40_000, 2) + " IDIOT!", "Such grrblatness."]
    )
    scores = score_toxicity(documents(spark, rows), model)
    assert scores.count() == len(rows)
    flagged = scores.where("toxic").selectExpr("doc_id", "p_insult > 0.5 AS insults")
    assert to_sorted_tuples(flagged) == [(1, True), (2, False)]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_two_forms_of_a_stem_score_higher_than_one_repeated_form(spark):
    endings = ["", "", "", " grrblat{0}a grrblat{0}a", " grrblat{0}a grrblat{0}b"]
    rows = [
        (text(30, n) + endings[n % 5].format(n), int(n % 5 == 4)) for n in range(300)
    ]
    model = fit_toxicity(table(spark, rows, "text string, toxic int"), ["toxic"])

    texts = [
        "grrblatish",
        "grrblatful",
        "grrblatish or grrblatish",
        "grrblatish or grrblatful",
    ]
    scores = score_toxicity(documents(spark, enumerate(texts)).coalesce(1), model)
    assert to_sorted_tuples(scores.where("toxic").select("doc_id")) == [(3,)]


def test_sample_size_is_capped_and_nothing_is_flagged_without_labels(spark):
    docs = documents(spark, {n: f"text {n}" for n in range(50)})
    rows = [(n, n % 2) for n in range(50)] * 2 + [(None, 1)]
    labels = table(spark, rows, "doc_id long, toxic int")
    assert sample_labelled_docs(docs, labels, rows=7).count() == 7
    model = fit_toxicity(sample_labelled_docs(docs, labels.limit(0)), ["toxic"])
    assert to_sorted_tuples(score_toxicity(docs, model).drop("doc_id").distinct()) == [
        (0.5, False)
    ]
