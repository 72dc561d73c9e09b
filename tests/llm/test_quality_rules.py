"""Tests for quality rule metrics and the statistical guarantee of their calibrated cutoffs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import table, to_sorted_tuples
from tests.llm.texts import (
    assert_matches_statement,
    assert_no_python_udfs,
    documents,
    explain_and_materialise,
    text,
    with_edge_case_rows,
)
from wardpulse.llm import quality_rules, queries, queries_sql
from wardpulse.llm.corpus import SCHEMAS, read_documents
from wardpulse.llm.quality_rules import (
    apply_cutoffs,
    binomial_tail,
    calibrate,
    judge_quality,
    measure_texts,
    filter_by_rules,
)


def binomial_cdf(successes, trials, p):
    counts = range(successes + 1)
    return sum(math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in counts)


def test_text_metrics_match_hand_computed_values(spark):
    metrics = measure_texts(
        documents(spark, {1: "a b c É!\n \na b c <#>\n \na b c É!"})
    )
    assert metrics.drop("doc_id", "text_hash", "stratum").first().asDict() == {
        "n_words": 12,
        "word_chars": 16,
        "n_symbols": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 11,
        "n_lines": 3,
        "n_capitals": 2,
        "n_exclamations": 2,
        "base_failed": True,
    }


def test_handles_edge_case_rows_and_applies_base_limits_without_labels(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(quality_rules, "materialise", explain_and_materialise)
    borderline_texts = [
        f"{'x ' * repeats}{text(100 - repeats, 1)}" for repeats in (50, 51)
    ]
    long_text = f"{text(30_000, 4)} {text(5_000, 4)}"
    texts = [text(50, 2), text(49, 3), *borderline_texts, long_text, "a\r\na\na\r\n"]
    docs = documents(spark, with_edge_case_rows(texts))
    labels = table(spark, [], SCHEMAS["labels"])
    verdicts = judge_quality(docs, labels)
    assert_matches_statement(verdicts, queries_sql.RULE_COUNTS, docs)
    assert_no_python_udfs(verdicts, capsys)

    filtered = filter_by_rules(docs, labels)
    assert (filtered.columns, to_sorted_tuples(filtered, "doc_id")) == (
        docs.columns,
        [(0,), (0,), (2,), (4,)],
    )
    assert judge_quality(docs.limit(0), labels).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    verdicts = queries.quality_rule_verdicts(spark, medium_dir)
    assert_matches_statement(
        verdicts, queries_sql.RULE_COUNTS, read_documents(spark, medium_dir)
    )
    assert verdicts.filter("base_failed AND kept").isEmpty()


def test_binomial_tail_is_accurate_even_when_terms_underflow(spark):
    cases = table(
        spark, [(0, 10), (3, 400), (10, 10), (20_000, 1_000_000)], "k long, n long"
    )
    tails = [
        row[0]
        for row in cases.select(binomial_tail(F.col("k"), F.col("n"), 0.02)).collect()
    ]
    assert tails[:3] == pytest.approx(
        [0.98**10, binomial_cdf(3, 400, 0.02), 1], rel=1e-9
    )
    assert tails[3] == pytest.approx(0.5, abs=0.005)


def test_each_stratum_cutoff_is_calibrated_on_its_own_holdout(spark):
    # High-quality "code" texts have many symbols, but are too few to shift the proposed cutoff.
    rng = random.Random(1)
    groups = [(None, 1, 0, 3, 1_000), ("code", 1, 0, 22, 500), ("rare", 1, 0, 3, 40)]
    groups += [
        (None, 0, 10, 14, 30_000),
        ("code", 0, 200, 300, 20),
        ("rare", 0, 200, 300, 20),
    ]
    rows = [
        (s, label, rng.randint(low, high))
        for s, label, low, high, n in groups
        for _ in range(n)
    ]
    baseline = measure_texts(documents(spark, {0: text(100, 1)}))
    counts = baseline.first().asDict()
    metrics = table(
        spark,
        (
            counts
            | dict(
                doc_id=n, text_hash=n, stratum=stratum, n_symbols=n_symbols, good=label
            )
            for n, (stratum, label, n_symbols) in enumerate(rows)
        ),
        f"{baseline.schema.toDDL().replace(' NOT NULL', '')}, good int",
    )
    cutoffs = calibrate(metrics, metrics.selectExpr("doc_id", "good AS quality"))

    cutoffs_by_stratum = {row.stratum: row for row in cutoffs.collect()}
    assert set(cutoffs_by_stratum) == {None, "code"}
    assert cutoffs_by_stratum[None].slack == 0 < cutoffs_by_stratum["code"].slack
    for row in cutoffs_by_stratum.values():
        assert row.p_value == pytest.approx(
            binomial_cdf(row.n_rejected, row.n_good, 0.02)
        )
        assert row.p_value <= 0.05 / 3

    verdicts = apply_cutoffs(metrics, cutoffs).groupBy("stratum", "good")
    pass_rates = {
        row[:2]: row[2] for row in verdicts.agg(F.expr("avg(int(kept))")).collect()
    }
    assert pass_rates.pop(("code", 1)) >= 0.98
    assert pass_rates == {
        (None, 0): 0,
        (None, 1): 1,
        ("code", 0): 0,
        ("rare", 0): 1,
        ("rare", 1): 1,
    }
