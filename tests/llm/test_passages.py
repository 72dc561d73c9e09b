"""Tests for repeated passage removal, checking chains and removed spans against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_words,
    read_stored_texts,
    text,
)
from wardpulse.llm import passage_search, passages, queries, shuffles
from wardpulse.llm.chaining import (
    GAP_COST,
    Match,
    align,
    compute_chain_scores,
    collinear_chains,
)
from wardpulse.llm.passages import remove_repeated_passages
from wardpulse.llm.words import unique_with_inverse
from wardpulse.operators import joins

MATCHES = st.builds(Match, st.integers(0, 200), st.integers(0, 200), st.integers(5, 30))


def find_exact_repeats(rows):
    """Map each document ID to the word positions in 50-word windows seen in earlier documents."""
    seen, repeated = set(), {}
    for doc_id, content in sorted(rows):
        words = content.encode().lower().split()
        windows = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        starts = [start for start, window in enumerate(windows) if window in seen]
        repeated[doc_id] = {start + offset for start in starts for offset in range(50)}
        seen.update(windows)
    return repeated


def get_removed_word_positions(row):
    return {
        pos
        for passage in row.passages
        for pos in range(passage.first_word, passage.end_word)
    }


@settings(max_examples=200)
@given(st.lists(MATCHES, min_size=1, max_size=25).map(sorted))
def test_chain_scores_match_brute_force(matches):
    best_scores = []
    for match in matches:
        gains = (
            score - GAP_COST * (match.start - prev.end + match.origin - prev.origin_end)
            for score, prev in zip(best_scores, matches)
            if prev.end - 5 < match.start and prev.origin_end - 5 < match.origin
        )
        best_scores.append(match.length + max(0, 0, *gains))
    assert [score for score, _ in compute_chain_scores(matches, 5)] == best_scores
    assert (
        sorted(match for chain in collinear_chains(matches, 5) for match in chain)
        == matches
    )


def test_chain_skips_out_of_order_match():
    matches = [Match(0, 100, 20), Match(22, 0, 5), Match(30, 131, 20)]
    assert list(collinear_chains(matches, 5)) == [
        [matches[0], matches[2]],
        [matches[1]],
    ]


def test_alignment_extends_seed_across_substitutions_insertions_and_deletions():
    source = list(range(100))
    edited = [
        -1,
        -2,
        *source[5:20],
        -3,
        *source[21:40],
        -4,
        -5,
        *source[40:60],
        *source[63:90],
        -6,
    ]
    assert align(edited, source, [Match(22, 25, 5)], 50, 0.8) == [
        (2, len(edited) - 1, 6)
    ]
    assert align(edited, source, [Match(22, 25, 5)], 50, 0.99) == []
    assert align(edited, source, [Match(0, 0, 500)], 50, 0.8) == []


@pytest.fixture(scope="module")
def cases(spark):
    """Return (input, expected) texts by case and all output rows. ``...`` means unchanged."""
    shared = generate_words(120, "shared")
    fuzzy = [f"typo{n}" if n % 12 == 6 else word for n, word in enumerate(shared)]
    passage = " ".join(shared)
    long_text = text(40_000, "long")
    texts = {
        "first": (f"{text(30, 1)} {passage} {text(30, 2)}", ...),
        "copy": (f"Own  start {passage.upper()}\nown énd.", "Own  start\nown énd."),
        "fuzzy": (" ".join(["before", *fuzzy, "after"]), "before after"),
        "twice": (f"{passage} between {passage}", "between"),
        "only": (f" {passage}\n", ""),
        "fifty": (" ".join(["a", *shared[33:83], "b"]), "a b"),
        "forty-nine": (" ".join(["c", *shared[33:82], "d"]), ...),
        "insert": (" ".join([*shared[:60], text(20, 3), *shared[60:]]), text(20, 3)),
        "within": (f"{text(70, 4)} {text(70, 4)}", ...),
        "stutter": ("la " * 300, ...),
        "more stutter": ("so " + "la " * 900 + "ti", "so ti"),
        "long": (long_text, ...),
        "long end": (
            f"{text(30_000, 5)} {' '.join(long_text.split()[-60:])}",
            text(30_000, 5),
        ),
        **{f"odd {i}": (content, ...) for i, content in enumerate(EDGE_CASE_TEXTS)},
    }
    rows = [(doc_id, content) for doc_id, (content, _) in enumerate(texts.values())]
    rows += [
        (None, passage),
        (99, f"x {passage}"),
        (99, f"x {passage}"),
        (99, text(200, 6)),
    ]
    docs = documents(spark, rows)
    result = remove_repeated_passages(docs)
    assert result.columns == [
        *docs.drop("passages").columns,
        "n_removed_words",
        "passages",
    ]
    return texts, result.collect()


def test_removes_expected_passages_in_each_case(cases):
    texts, rows = cases
    rows_by_id = {row.doc_id: row for row in rows}
    for doc_id, (name, (content, expected)) in enumerate(texts.items()):
        expected = content if expected is ... else expected
        assert rows_by_id[doc_id].text == expected, name
        n_removed = len((content or "").split()) - len((expected or "").split())
        assert rows_by_id[doc_id].n_removed_words == n_removed, name
    assert rows_by_id[2].passages[0] == (1, 121, 0, 10)


def test_null_ids_are_unchanged_and_duplicate_ids_are_processed_independently(cases):
    rows = [
        (row.doc_id, row.n_removed_words)
        for row in cases[1]
        if row.doc_id in (None, 99)
    ]
    assert sort_rows(rows) == [(99, 0), (99, 120), (99, 120), (None, 0)]


def test_finds_passage_when_all_its_seeds_occur_in_earlier_fragments(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 10)
    monkeypatch.setattr(shuffles, "ROWS_PER_SALT", 1)
    rng = random.Random(3)
    words = generate_words(400, "quoted")
    spans = [(start, 30) for start in range(0, 400, 10)]
    spans += [(rng.randrange(340), rng.randint(45, 70)) for _ in range(60)]
    quotes = (" ".join(words[start : start + size]) for start, size in spans)
    rows = [(n, f"a{n} {quote} z{n}") for n, quote in enumerate(quotes)]
    result = remove_repeated_passages(documents(spark, rows))
    actual = {row.doc_id: get_removed_word_positions(row) for row in result.collect()}
    assert actual == find_exact_repeats(rows)
    assert sum(map(bool, actual.values())) > 15


def test_finds_edited_quote_after_any_number_of_earlier_fragments(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(shuffles, "ROWS_PER_SALT", 1)
    quotes, expected = [], {}
    for n_fragments in (1, 3, 70):
        words = generate_words(80, n_fragments)
        quotes += [words[:40], words[40:]] * n_fragments + [words]
        # Add a copy with a synthetic edit.
        expected[len(quotes)] = [(1, 81, len(quotes) - 1, 1)]
        quotes.append([*words[:40], "typo", *words[41:]])
    rows = [(n, f"a{n} {' '.join(quote)} z{n}") for n, quote in enumerate(quotes)]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert {row.doc_id: row.passages for row in result if row.passages} == expected


def test_query_removes_all_exact_repeats_and_only_passages_similar_to_source(
    spark, medium_dir
):
    texts = dict(read_stored_texts(medium_dir))
    repeated = find_exact_repeats(texts.items())
    rows = queries.texts_without_repeats(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words, removed = texts[row.doc_id].split(), get_removed_word_positions(row)
        assert repeated[row.doc_id] <= removed
        assert row.text.split() == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        for start, end, source_id, _ in row.passages:
            source_words = set(texts[source_id].lower().split())
            assert source_id < row.doc_id and end - start >= 50
            assert sum(
                word.lower() in source_words for word in words[start:end]
            ) >= 0.8 * (end - start)


def test_finds_short_passages_with_up_to_20_percent_of_words_edited(spark):
    rows, expected = [], {}
    sizes = [
        (50, 5),
        (50, 10),
        (60, 6),
        (60, 9),
        (60, 12),
        (100, 15),
        (100, 20),
        (50, 11),
    ]
    for size, n_edits in sizes * 10:
        n = len(rows)
        words = generate_words(size, f"planted {n}")
        # Space the synthetic edits evenly to break as many seeds as possible.
        edit_positions = {int((edit + 0.5) * size / n_edits) for edit in range(n_edits)}
        edited = [
            f"typo{pos}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        ]
        rows += [
            (n, " ".join(words)),
            (n + 1, " ".join([*generate_words(n, f"own {n}"), *edited, "end"])),
        ]
        if n_edits <= size / 5:
            expected[n + 1] = set(range(n, n + size))
    result = remove_repeated_passages(documents(spark, rows)).collect()
    actual = {
        row.doc_id: get_removed_word_positions(row) for row in result if row.passages
    }
    assert actual.keys() == expected.keys()
    for doc_id, removed in actual.items():
        # Two matching words and the adjacent edit may remain at either end.
        assert removed <= expected[doc_id] and len(removed) >= max(
            50, len(expected[doc_id]) - 6
        )


def test_texts_sharing_only_a_phrase_are_not_aligned(spark, monkeypatch):
    original_fn = passage_search._aligned_tiles
    pair_counts = []

    def alignment_spy(tiles, *args):
        pair_counts.append(tiles.count())
        return original_fn(tiles, *args)

    monkeypatch.setattr(passage_search, "_aligned_tiles", alignment_spy)
    # Append the phrase to one copy of each repeated line, making it that text's rarest seed.
    lines = [text(48, f"line {n}") for n in range(10)]
    rows = list(enumerate([*lines * 20, *(f"{line} one of these" for line in lines)]))
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert [row.doc_id for row in result if row.passages] == []
    # The 21 texts that share a line are paired only with each other.
    assert sum(pair_counts) == 10 * (21 * 20 // 2)


def test_texts_sharing_a_line_are_joined_once_per_pair_not_per_seed(spark, monkeypatch):
    original_fn = passage_search._meetings
    join_counts = []

    def join_spy(probes, postings):
        sources = postings.selectExpr("home", "doc_id AS source_id")
        join_counts.append(
            sources.join(probes, "home").filter("source_id < doc_id").count()
        )
        return original_fn(probes, postings)

    monkeypatch.setattr(passage_search, "_meetings", join_spy)
    rows = [
        (n, f"{text(20, n)} {text(45, 'line')} {text(20, -n - 1)}") for n in range(25)
    ]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert [row.doc_id for row in result if row.passages] == []
    assert sum(join_counts) == 25 * 24 // 2


def packed(words):
    return np.array(words, passage_search.WORD_TYPE).tobytes()


@settings(max_examples=100)
@given(st.sets(st.integers(0, 29), max_size=9), st.sets(st.integers(0, 29), max_size=3))
def test_tile_search_matches_chaining_on_periodic_texts(replaced, deleted):
    target = list(range(30)) * 5
    source = (
        [word + 100 * (word in replaced) for word in range(30) if word not in deleted]
        * 5
    )[7:]
    actual = passage_search._find_tile_passages(
        packed(target), [(1, packed(source))], 50, 0.8
    )
    assert [passage[:3] for passage in actual] == passage_search.find_passages_between(
        target, source, 50, 0.8
    )


def find_candidate_pairs(pairs):
    targets, sources = (pa.array(map(packed, side)) for side in zip(*pairs))
    return passage_search._find_candidate_pairs(targets, sources, 50, 0.8).tolist()


def test_tiles_with_widely_scattered_shared_words_are_not_aligned():
    target = [1] * 20 + [2] * 20 + [3] * 20
    scattered = [word for word in (1, 7, 2, 8, 3) for _ in range(60)]
    assert find_candidate_pairs(
        [(target, scattered), (target, target), (target, [9] * 60)]
    ) == [1]
    assert find_candidate_pairs([(target, [9] * 60)]) == []


def test_alignment_prefilters_have_no_false_negatives(monkeypatch):
    rng, pairs = random.Random(5), []
    for _ in range(1_500):
        vocabulary = range(rng.choice([12, 100, 100_000]))
        source = rng.choices(vocabulary, k=rng.randint(45, 75))
        target = source.copy()
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(target))
            target[pos : pos + rng.randrange(9)] = rng.choices(
                vocabulary, k=rng.randrange(9)
            )
        pairs.append(
            [[*rng.choices(vocabulary, k=9), *side] for side in (target, source)]
        )
    actual = {
        n: passage_search.find_passages_between(*pairs[n], 50, 0.8)
        for n in find_candidate_pairs(pairs)
    }
    monkeypatch.setattr(passage_search, "_is_isolated", lambda *_: False)
    expected = [passage_search.find_passages_between(*pair, 50, 0.8) for pair in pairs]
    assert [actual.get(n, []) for n in range(len(pairs))] == expected
    assert 500 < sum(map(bool, expected)) <= len(actual) < len(pairs)


def test_repeated_word_matches_with_same_origin_are_not_chained(monkeypatch):
    monkeypatch.setattr(
        passages, "collinear_chains", lambda *_: pytest.fail("They were chained.")
    )
    positions = np.arange(300)
    zeros = np.zeros(300, int)
    assert not list(
        passages._build_seed_chains(
            zeros + 1, zeros, positions, zeros, passages.PassageRule()
        )
    )


@pytest.mark.parametrize(
    "size, bits", [(0, 8), (999, 8), (999, 54), (999, 55), (999, 64)]
)
def test_unique_with_inverse_matches_numpy_for_any_bit_width(size, bits):
    seeds = np.random.default_rng(bits).integers(0, 1 << bits, size, np.uint64)
    for actual, expected in zip(
        unique_with_inverse(seeds), np.unique(seeds, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


def test_later_sources_are_aligned_while_they_share_uncovered_seeds():
    words = list(range(140))
    sources = enumerate(
        map(packed, [words[:70], words[:70], words[5:60], words[20:71], words])
    )
    actual = passage_search._find_tile_passages(packed(words), sources, 50, 0.8)
    assert list(actual) == [(0, 70, 0, 0), (20, 71, 0, 3), (0, 140, 0, 4)]


@settings(max_examples=300)
@given(st.randoms(use_true_random=True), st.integers(50, 90), st.floats(0, 0.6))
def test_passage_seeds_are_never_pruned_regardless_of_other_shared_seeds(
    rng, size, noise_rate
):
    edit_positions = set(rng.sample(range(size), size // 5))
    source = []
    shared_seeds = []
    for word in range(size):
        source += (
            rng.choice([[], [-1], [-1, word]]) if word in edit_positions else [word]
        )
        if source[-3:] == [word - 2, word - 1, word] and word >= 2:
            shared_seeds.append((word - 2, len(source) - 3))
    for in_source, seeds in zip((False, True), zip(*shared_seeds)):
        positions = np.array(
            sorted({*seeds, *(n for n in range(-30, 140) if rng.random() < noise_rate)})
        )
        is_candidate, _ = passage_search._in_possible_passage(
            positions, np.zeros_like(positions), 50, 0.8, in_source=in_source
        )
        assert set(seeds) <= set(positions[is_candidate])


def test_seeds_requiring_too_many_edits_are_pruned():
    for positions in (
        np.arange(0, 400, 2),
        np.arange(12),
        np.array([*range(6), *range(14, 20)]),
    ):
        is_candidate, _ = passage_search._in_possible_passage(
            positions, np.zeros_like(positions), 50, 0.8, in_source=False
        )
        assert not is_candidate.any()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
