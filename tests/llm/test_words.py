"""Tests that the vectorised word helpers match their plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wardpulse.llm.corpus import slices
from wardpulse.llm.words import NON_ALPHANUMERIC, find, hash_ngrams, tokenize

TEXTS = st.lists(st.text("aB1 \t\n\v_é😀\0\u00a0"), min_size=1, max_size=5)


@settings(max_examples=200)
@given(TEXTS)
def test_tokenize_matches_reference_regex(texts):
    words = tokenize(
        pa.array(["skipped", *texts]).slice(1), NON_ALPHANUMERIC, lower=True
    )
    tokens = np.array(
        [words.data[start:end] for start, end in zip(words.starts, words.ends)], object
    )
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    assert [text_tokens.tolist() for text_tokens in words.by_text(tokens)] == expected


def test_words_differing_by_one_byte_or_length_have_distinct_hashes():
    words = {"\0" * size for size in range(1, 70)}
    words |= {
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(60)
        for suffix_len in range(12)
    }
    first_hashes, second_hashes = np.split(
        tokenize(pa.array([" ".join(words)] * 2)).hashes(), 2
    )
    assert len(set(first_hashes)) == len(words)
    assert (first_hashes == second_hashes).all()


def test_ngram_hashes_are_equal_iff_words_are_equal():
    words = np.random.default_rng(1).choice(list("abc"), 2_000)
    hashes = hash_ngrams(tokenize(pa.array([" ".join(words)])).hashes(), 5)[:-4]
    ngrams = ["".join(words[start : start + 5]) for start in range(len(hashes))]
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_find_distinguishes_hashes_with_equal_low_bits():
    known_hashes = np.array([5, 2**40 + 7], np.uint64)
    values = np.array([7, 2**40 + 7, 2**50 + 5], np.uint64)
    assert [indices.tolist() for indices in find(known_hashes, values)] == [[1], [1]]
    assert [indices.tolist() for indices in find(known_hashes[:0], values)] == [[], []]


def test_slices_split_on_row_boundaries():
    batch = pa.record_batch({"text": ["", "x" * 50, "y", "z" * 9, ""]})
    parts = [
        part["text"].to_pylist() for part in slices([batch, batch.slice(0, 0)], size=10)
    ]
    assert parts == [[""], ["x" * 50, "y"], ["z" * 9, ""]]
