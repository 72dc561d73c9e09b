"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from tests.builders import table, to_sorted_tuples
from tests.llm.texts import (
    documents,
    sort_rows,
    generate_words,
    read_stored_texts,
    text,
)
from wardpulse.llm import heavy_light, near_duplicates, queries, shuffles
from wardpulse.llm.components import connected_components
from wardpulse.llm.heavy_light import (
    ALWAYS_HEAVY,
    choose_size_boundary,
    find_overlapping_pairs,
)
from wardpulse.llm.near_duplicates import (
    find_near_duplicate_groups,
    drop_near_duplicates,
)
from wardpulse.operators import joins

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def brute_force_components(rows, width=5, percent=80):
    shingle_sets = []
    for _, content in rows:
        words = (content or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = (
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    )
    ids = [
        [rows[node][0] for node in group]
        for group in find_connected_components(len(rows), edges)
    ]
    return sort_rows(
        (doc_id, len(shingles), min((i for i in group if i is not None), default=None))
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, ids)
    )


def generate_similar_texts(seed):
    """Yield texts derived by small edits, so that many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    for cluster_id, size in enumerate([3, 6, 9, 14, 25, 50, 90, 200]):
        variants = [
            generate_words(size, cluster_id)
            + generate_words(size // 3, "common ending")
        ]
        for _ in range(35):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            inserted_words = rng.choices(["x", "Y"], k=rng.randint(0, 3))
            words[position : position + rng.randint(0, 2)] = inserted_words
            variants.append(words)
        yield from map(" ".join, variants)


def generate_edge_case_rows(seed):
    at_threshold = [text(count, "exactly four in five") for count in (44, 54)]
    below_threshold = [text(count, "just below") for count in (83, 104)]
    long_texts = [text(count, "very long") for count in (60_000, 50_000)]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "ONE two",
        "one\tTWO",
        "É a",
        "é a",
        "b " * 5,
        "b " * 99,
    ]
    texts = [
        *generate_similar_texts(seed),
        *at_threshold,
        *below_threshold,
        *long_texts,
        *edge_cases,
    ]
    rows = list(zip(random.Random(seed).sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], text(30, "other")),
        (None, texts[99]),
        (None, "alone"),
    ]


@pytest.mark.parametrize("width, percent, boundary", [(5, 80, None), (2, 60, 8)])
def test_groups_match_brute_force(spark, monkeypatch, width, percent, boundary):
    if boundary:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SHARD", 10)
        monkeypatch.setattr(shuffles, "ROWS_PER_SALT", 1)
    rows = generate_edge_case_rows(width)
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), width, percent, boundary
    )
    assert sort_rows(
        groups_df.select(*RESULT_COLUMNS).collect()
    ) == brute_force_components(rows, width, percent)


def test_query_matches_brute_force(spark, medium_dir):
    actual_df = queries.near_duplicate_components(spark, medium_dir)
    assert sort_rows(actual_df.collect()) == brute_force_components(
        read_stored_texts(medium_dir)
    )


@pytest.mark.parametrize("boundary", [0, 5, 99, None])
def test_overlap_join_is_independent_of_size_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(heavy_light, "_LIST_PART", 4)
    rng = random.Random(1)
    token_sets = [set(rng.sample(range(30), rng.randint(1, 9))) for _ in range(80)]
    clusters = [member if member % 2 else 0 for member in range(80)]
    entries = [
        (m, clusters[m], token, 1, 1)
        for m, tokens in enumerate(token_sets)
        for token in tokens
    ]
    schema = "member long, cluster long, token long, size long, reach long"
    assert to_sorted_tuples(
        find_overlapping_pairs(table(spark, entries, schema), boundary)
    ) == [
        (a, b)
        for a, b in itertools.combinations(range(80), 2)
        if len(token_sets[a] & token_sets[b]) >= 2 and clusters[a] != clusters[b]
    ]


def test_size_boundary_minimizes_estimated_cost():
    assert choose_size_boundary([(2, 1, 50), (3, 9, 5), (4, 6, 40), (9, 36, 30)]) == 5
    assert (
        choose_size_boundary([(5, 10, 4), (ALWAYS_HEAVY, 1, 10**9)])
        == choose_size_boundary([])
        == 0
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = near_duplicates._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    words = generate_words(120, "crowd")
    variants = [
        " ".join([*words[: n % 120], f"w{n}", *words[n % 120 + 1 :]])
        for n in range(1_500)
    ]
    rows = [
        *enumerate(variants * 2),
        (0, variants[0]),
        (None, variants[1]),
        (-1, None),
        (-2, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [(-2,), (-1,), (0,)]
    assert sum(pair_counts) < 2 * len(variants)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = list(itertools.pairwise(rng.sample(range(100), 100)))
    edges += [(199, leaf) for leaf in range(100, 200)]
    edges += [tuple(rng.choices(range(200, 300), k=2)) for _ in range(70)]
    roots = to_sorted_tuples(
        connected_components(table(spark, [*edges, (1, None)], "a long, b long"))
    )
    assert roots == [
        (n, min(g))
        for n, g in enumerate(find_connected_components(300, edges))
        if n != min(g)
    ]


def test_connected_components_converges_on_long_path(spark):
    edges_df = spark.range(2**16).selectExpr("id AS a", "id + 1 AS b")
    assert to_sorted_tuples(connected_components(edges_df).groupBy("root").count()) == [
        (0, 2**16)
    ]
