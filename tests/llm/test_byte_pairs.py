"""Tests for tree-reduced BPE: parity with ``tiktoken`` and round-trip decoding."""

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import table, to_sorted_tuples
from tests.llm.texts import (
    documents,
    sort_rows,
    read_stored_texts,
    text,
    with_edge_case_rows,
)
from wardpulse.llm import queries
from wardpulse.llm.byte_pairs import (
    SPLIT_PATTERN,
    TreeEncoder,
    decode_ids,
    encode_texts,
    read_ranks,
)
from wardpulse.llm.tokens import get_tokenizer_path


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path(queries.BYTE_PAIR_RANKS))


@settings(max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True),
    st.text("ab", min_size=30),
)
def test_encoding_matches_tiktoken_with_arbitrary_merge_ranks(merged_tokens, content):
    tokens = [*(bytes([code]) for code in range(256)), *map(str.encode, merged_tokens)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    content = " ".join([content, *(f"\n{token}" for token in merged_tokens)])
    assert TreeEncoder(ranks).encode(content).tolist() == make_tiktoken_encoder(ranks)(
        content
    )


def test_join_is_associative(ranks):
    encoder = TreeEncoder(ranks)
    a, b, c = (
        tuple(encoder.encode(part).tolist())
        for part in ("unchar", "acteristi", "callyy")
    )
    expected = tuple(make_tiktoken_encoder(ranks)("uncharacteristicallyy"))
    assert (
        encoder.join(encoder.join(a, b), c)
        == encoder.join(a, encoder.join(b, c))
        == expected
    )


def test_unicode_splitting_matches_tiktoken(ranks):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    content = "".join(f"{chr(code)}'s " for code in code_points)
    content += "".join(f"\n\n{chr(code)}" for code in range(0x3100))
    assert TreeEncoder(ranks).encode(content).tolist() == make_tiktoken_encoder(ranks)(
        content
    )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, ranks):
    long_texts = [
        "a" * 20_001,
        " " * 5_000 + "x",
        text(30_000, 1),
        text(9_000, 2).replace(" ", ""),
    ]
    rows = with_edge_case_rows(["We'll  see:\r\n<|endoftext|> 日本語 ١٢٣", *long_texts])
    encoded_df = encode_texts(documents(spark, rows), ranks)
    encode = make_tiktoken_encoder(ranks)
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (i, encode(t or "")) for i, t in rows
    )
    decoded = decode_ids(encoded_df, ranks).collect()
    assert sort_rows(decoded) == sort_rows((i, (t or "").encode()) for i, t in rows)


def test_handles_null_ids_unknown_ids_and_empty_input(spark, ranks):
    ids_df = table(
        spark, [(1, None), (2, [None, -1, 10**9, 2**40])], "doc_id int, ids array<long>"
    )
    assert to_sorted_tuples(decode_ids(ids_df, ranks)) == [
        (1, b""),
        (2, "\ufffd".encode() * 4),
    ]
    assert encode_texts(documents(spark, []), ranks).collect() == []


def test_query_returns_digests_of_ids_and_text(spark, medium_dir, ranks):
    def digest(content):
        return hashlib.sha256(content.encode()).hexdigest()

    encode = make_tiktoken_encoder(ranks)
    expected = [
        (
            doc_id,
            len(ids := encode(content)),
            digest(",".join(map(str, ids))),
            digest(content),
        )
        for doc_id, content in read_stored_texts(medium_dir)
    ]
    assert sorted(queries.byte_pair_round_trip(spark, medium_dir).collect()) == sorted(
        expected
    )
