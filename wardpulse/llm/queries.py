"""Predefined queries that run each operator with default settings on a directory's full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.llm.byte_pairs import encode_texts, read_ranks
from wardpulse.llm.corpus import read_corpus_table, read_documents
from wardpulse.llm.licenses import scan_licenses
from wardpulse.llm.near_duplicates import find_near_duplicate_groups
from wardpulse.llm.packing import SEQUENCE_TOKENS, pack_pieces
from wardpulse.llm.passages import remove_repeated_passages
from wardpulse.llm.quality_model import score_quality
from wardpulse.llm.quality_rules import judge_quality
from wardpulse.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from wardpulse.llm.toxicity import (
    CATEGORY_KEYWORDS,
    fit_toxicity,
    sample_labelled_docs,
    score_toxicity,
    with_keyword_labels,
)

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_documents(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).drop("text_hash")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and return each text with its removed spans."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules calibrated per language."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return judge_quality(read_documents(spark, data_dir), labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probabilities of insult, contempt and, given those, toxicity."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    examples = with_keyword_labels(sample_labelled_docs(docs, labels))
    return score_toxicity(docs, fit_toxicity(examples, [*CATEGORY_KEYWORDS, "toxic"]))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks = read_ranks(get_tokenizer_path(BYTE_PAIR_RANKS))
    return encode_texts(
        read_documents(spark, data_dir), ranks, decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a third of the labels for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    trusted = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .filter("quality = 1")
    )
    scored = score_quality(read_documents(spark, data_dir), trusted)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license phrases and notices found in each document."""
    return scan_licenses(read_documents(spark, data_dir)).documents
