"""Tests for the containment join against a brute-force comparison of all blocks and templates."""

import itertools
import random
import re

import pytest

from tests.builders import to_sorted_tuples
from tests.llm.texts import (
    assert_matches_statement,
    documents,
    sort_rows,
    text,
    with_edge_case_rows,
)
from wardpulse.llm import queries, queries_sql
from wardpulse.llm.corpus import read_documents
from wardpulse.llm.license_texts import TEMPLATES
from wardpulse.llm.licenses import scan_licenses


def tokenize_words(content):
    return re.findall(rb"[0-9a-z\x80-\xff]+", content.encode().lower())


def brute_force_matches(rows, percent):
    stride = max(len(tokenize_words(notice)) for _, notice in TEMPLATES)
    combinations = itertools.product(rows, enumerate(TEMPLATES))
    for (doc_id, content), (template_id, (label, notice)) in combinations:
        words = tokenize_words(content)
        template_bigrams = set(itertools.pairwise(tokenize_words(notice)))
        for start in range(0, len(words), stride):
            overlap = template_bigrams & set(
                itertools.pairwise(words[start : start + 2 * stride + 1])
            )
            if 100 * len(overlap) >= percent * len(template_bigrams):
                yield doc_id, start, template_id, len(overlap) / len(
                    template_bigrams
                ), label


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = random.Random(percent)

    def make_noisy_notice():
        words = [
            word for word in rng.choice(TEMPLATES)[1].split() if rng.random() > 0.1
        ]
        return " ".join([text(rng.randrange(30), rng.random()), *words])

    rows = [(n, "\n".join(make_noisy_notice() for _ in range(3))) for n in range(120)]
    matches = scan_licenses(documents(spark, rows), percent=percent).matches.collect()
    assert sort_rows(matches) == sort_rows(brute_force_matches(rows, percent)) != []


def test_detects_phrases_and_notices_and_handles_edge_case_rows(spark):
    texts = [
        "CC-BY, cc_by; ALL\nRights. Reserved",
        text(50_000, 1) + " licensed under the\n * Apache License Version 2",
        "cc byte éall rights reserved general public",
        "license",
    ]
    docs_df = documents(spark, with_edge_case_rows(texts))
    actual_df = scan_licenses(docs_df).documents
    assert_matches_statement(actual_df, queries_sql.LICENSE_PHRASES, docs_df)
    assert to_sorted_tuples(
        actual_df.filter("score > 0 OR labels != ''").distinct()
    ) == [
        (0, 7, 3, 0, 4, "cc-by,reserved", "cc-by,reserved", 1),
        (1, 50_007, 0, None, None, "", "apache-2.0", 6 / 7),
    ]
    assert scan_licenses(docs_df.limit(0)).documents.collect() == []


def test_query_matches_reference_sql_and_adds_labels(spark, medium_dir):
    actual_df = queries.license_findings(spark, medium_dir)
    docs_df = read_documents(spark, medium_dir)
    assert_matches_statement(actual_df, queries_sql.LICENSE_PHRASES, docs_df)
    mit_doc_ids = to_sorted_tuples(
        docs_df.filter("text LIKE '%under the MIT License%'"), "doc_id"
    )
    assert (
        set(to_sorted_tuples(actual_df.filter("labels LIKE '%mit%'"), "doc_id"))
        >= set(mit_doc_ids)
        != set()
    )
