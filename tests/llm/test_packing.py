"""Tests for token pieces against the reference tokenizer, and packing against naive best-two-fit."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import table, to_sorted_tuples
from tests.llm.texts import (
    documents,
    sort_rows,
    read_stored_texts,
    text,
    with_edge_case_rows,
)
from wardpulse.llm import queries, tokens
from wardpulse.llm.packing import assemble_sequences, pack_documents, pack_pieces, place
from wardpulse.llm.tokens import tokenize_into_pieces, get_tokenizer_path


def expected_pieces(rows, max_length, tokenizer_name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, content in rows:
        ids = np.array(
            [*tokenizer.encode(content or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def group_by_sequence(placements, capacity):
    """Validate (sequence, offset, length) placements and return the piece lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
        sequences[sequence_id].append(length)
    return list(sequences.values())


def pack_lengths(lengths, capacity):
    return group_by_sequence(
        zip(*place(np.array(lengths), capacity), lengths), capacity
    )


def pack_naively(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        gap = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= gap
        ]
        if pairs and len(sequence) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence += pair
        yield sequence


def test_swapping_one_piece_for_two_uses_fewer_sequences_than_greedy_packing():
    assert pack_lengths([5, 4, 3, 3, 3, 2], 10) == [[5, 3, 2], [4, 3, 3]]


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40))
def test_histogram_packing_matches_naive_packing(lengths):
    assert pack_lengths(lengths, 30) == list(pack_naively(lengths, 30))


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 1_000)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 500)
    edge_case_text = "It's <|endoftext|> e \u0301 ΟΔΟΣ 12,5\u001c- " + "long" * 500
    rows = with_edge_case_rows(
        [edge_case_text, "a " * 63, "a " * 64, text(20_000, "long"), edge_case_text]
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(name), 64
    )
    assert sort_rows(pieces_df.collect()) == sort_rows(expected_pieces(rows, 64, name))


def test_query_packs_all_pieces_with_near_optimal_sequence_count(spark, medium_dir):
    actual = queries.packed_pieces(spark, medium_dir).collect()
    expected = expected_pieces(read_stored_texts(medium_dir), 2048)
    assert sorted(row[:5] for row in actual) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    sequences = group_by_sequence(
        [(row.sequence_id, row.offset, row.length) for row in actual], 2048
    )
    assert len(sequences) <= sum(map(sum, sequences)) / 2048 + 2


def test_rows_with_same_doc_id_are_distributed_across_pools(spark):
    pieces_df = spark.range(9_000).selectExpr(
        "7 AS doc_id", "1 + id % 99 AS length", "'x' AS row"
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "row AS offset"), 100, pool_pieces=1_000
    )
    sequences = group_by_sequence(
        to_sorted_tuples(packed_df, "sequence_id", "offset", "length"), 100
    )
    assert sum(map(len, sequences)) == 9_000
    assert len(sequences) < 1.03 * sum(map(sum, sequences)) / 100


def test_invalid_lengths_get_null_placement(spark):
    packed_df = pack_pieces(table(spark, [(None,), (0,), (5,), (6,)], "length int"), 5)
    assert to_sorted_tuples(packed_df) == [
        (None, None, None),
        (0, None, None),
        (5, 0, 0),
        (6, None, None),
    ]


def test_assemble_sequences_concatenates_pieces(spark):
    docs_df = documents(spark, {1: "a", 2: "b c", 3: None})
    path = get_tokenizer_path("word_bpe_49k.json")
    [sequence] = assemble_sequences(pack_documents(docs_df, path)).collect()
    pieces = expected_pieces([(2, "b c"), (1, "a"), (3, None)], 2048)
    assert sequence[1:] == (
        6,
        [2, 1, 3],
        [0, 3, 5],
        b"".join(piece[-1] for piece in pieces),
    )
    assert pack_documents(docs_df.limit(0), path).collect() == []
