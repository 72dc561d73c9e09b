"""Tests that fingerprint collision rates match the generalised Jaccard similarity."""

import math
import random
import statistics
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    assert_no_python_udfs,
    documents,
    generate_words,
    text,
    with_edge_case_rows,
)
from wardpulse.llm.fingerprints import (
    SAMPLES,
    fingerprint_texts,
    fingerprint_similarity,
)


def generalised_jaccard(*texts):
    a, b = (
        Counter({w: 1 + math.log(n) for w, n in Counter(t.split()).items()})
        for t in texts
    )
    return (a & b).total() / (a | b).total()


def ranking_all_terms(content):
    """Compute a reference weighted MinHash fingerprint without pruning, using Spark's hashes."""

    def spark_hash(*fields):
        seed = 42
        for field in fields:
            seed = xxh64_intdigest(field, seed)
        return seed

    def score_term(word, count, sample):
        term_hash = spark_hash(word.encode())
        bits = spark_hash(struct.pack("<Q", term_hash ^ sample))
        u, v, w = (((bits >> shift) % 2**21 + 0.5) / 2**21 for shift in (0, 21, 42))
        x = -math.log(1 - u)
        y = -math.log(v)
        z = -math.log(w)
        c, r = x + y, z + math.log((x + y) / x)
        level = math.floor(math.log(1 + math.log(count)) / r + z / r)
        sample_hash = spark_hash(
            *map(struct.pack, ("<Q", "<i", "<q"), (term_hash, sample, level))
        )
        return c * math.exp(-r * (level - z / r + 1)), sample_hash % 2**16

    term_counts = Counter(content.lower().split() or [""]).items()
    minima = (
        min(score_term(*term, sample) for term in term_counts)
        for sample in range(SAMPLES)
    )
    return "".join(f"{sample_hash:04x}" for _, sample_hash in minima)


def pair(scenario, seed):
    rng = random.Random(seed)
    if scenario == "one word":
        return (f"w{seed} " * count for count in (2, 40))
    if scenario == "weights only":
        counts = [1, 1, 2, 9, 60]
        return (
            " ".join(f"{w} " * rng.choice(counts) for w in generate_words(20, seed))
            for _ in range(2)
        )
    return (
        text(100, seed),
        f"{text(30 if scenario == 'far' else 90, seed)} {text(20, -seed)}",
    )


def test_collision_rate_matches_similarity_and_samples_are_independent(spark):
    scenarios = ("one word", "weights only", "far", "near")
    pairs = [tuple(pair(scenarios[n % 4], n + 1)) for n in range(2_400)]
    docs_df = documents(
        spark, enumerate(content for text_pair in pairs for content in text_pair)
    )
    by_pair = fingerprint_texts(docs_df).groupBy(F.expr("doc_id div 2"))
    actual = dict(
        by_pair.agg(
            fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
        ).collect()
    )

    for offset, scenario in enumerate(scenarios):
        expected = {
            n: generalised_jaccard(*pairs[n]) for n in range(offset, len(pairs), 4)
        }
        z_scores = [
            (actual[n] - j) / math.sqrt(j * (1 - j) / SAMPLES)
            for n, j in expected.items()
        ]
        assert statistics.mean(z_scores) == pytest.approx(0, abs=0.15), scenario
        assert statistics.stdev(z_scores) == pytest.approx(1, abs=0.1), scenario


@pytest.mark.parametrize("contenders", [3, 8])
def test_term_pruning_does_not_change_fingerprints(spark, monkeypatch, contenders):
    # With three candidates, most texts have a sample in which no term passes the pruning threshold.
    monkeypatch.setattr("wardpulse.llm.fingerprints._CONTENDERS", contenders)
    texts = [text(n_words, n_words) for n_words in (*range(120), 3_000)]
    texts += [content for seed in range(30) for content in pair("weights only", seed)]
    actual_df = fingerprint_texts(documents(spark, enumerate(texts)))
    assert sorted(actual_df.collect()) == list(enumerate(map(ranking_all_terms, texts)))


def test_handles_edge_case_rows_and_equal_weights(spark, capsys):
    long_text = text(40_000, 1)
    rows = with_edge_case_rows(["b A\ta", "a a  b", "a b b", long_text, long_text])
    docs_df = documents(spark, rows).withColumn("sample", F.expr("left(text, 9)"))
    fingerprints_df = fingerprint_texts(docs_df, ["doc_id", "sample"])
    assert_no_python_udfs(fingerprints_df, capsys)

    rows = [(doc_id, content and content[:9]) for doc_id, content in rows]
    actual = {
        (row.doc_id, row.sample): row.fingerprint for row in fingerprints_df.collect()
    }
    assert fingerprints_df.count() == len(actual) and set(actual) == set(rows)
    assert {len(fingerprint) for fingerprint in actual.values()} == {4 * SAMPLES}
    ordered = [actual[row] for row in rows]
    assert list(map(ordered.index, ordered[:9])) == [0, 0, 2, 3, 3, 5, 5, 5, 8]
    assert fingerprint_texts(documents(spark, [])).collect() == []
