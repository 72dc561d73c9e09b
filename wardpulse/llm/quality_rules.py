"""Quality rules with statistically guaranteed cutoffs, implemented entirely in Spark SQL.

Two fixed base rules reject texts that are very short or highly repetitive. The other rules cap
ratios such as symbols per word, with cutoffs calibrated on labels using *Learn then Test*
(Angelopoulos et al., 2021):

1. A quarter of the labelled texts is the training split, used to choose for each rule the candidate
   cutoff that best separates bad texts from good ones.
2. The rest is the holdout. In each stratum the candidate cutoffs are tested jointly with decreasing
   slack, using an exact binomial test of the null hypothesis that the false rejection rate exceeds
   the limit. The strictest setting that passes is used.

Fixed-sequence testing needs no correction within a stratum, and the significance level is divided
among the strata (Bonferroni), so the limit holds in all strata simultaneously.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.llm.corpus import select_keyed_texts, exclude_documents
from wardpulse.llm.expressions import WORD_PATTERN, count_chars, let, extract_words
from wardpulse.operators.joins import broadcast_if_small
from wardpulse.sources.scratch import materialise

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# Each rule sets an upper bound on a ratio, given as (numerator, denominator) columns.
RULES = {
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "exclamations": ("n_exclamations", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "word_length": ("word_chars", "n_words"),
}

# Ratios and cutoffs are quantized to log-scale levels: eight per doubling, from 2 ** -12 to 2 ** 12.
_LEVELS_PER_DOUBLING = 8
_TOP_LEVEL = 12 * _LEVELS_PER_DOUBLING

# Cost of a false rejection: a candidate cutoff must reject this many bad texts per good one.
_GOOD_TEXT_WORTH = 50


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    false_rejection: float = 0.02,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute text metrics, calibrate the rules on ``labels`` and apply them.

    Returns the columns of ``measure_texts``, plus ``failed_rules`` (rule names) and ``kept``.
    There is one output row per input row, including duplicates and null ids. Null or empty texts
    fail the base rules. Null is treated as its own stratum. A ratio equal to its cutoff passes.
    """
    metrics = materialise(measure_texts(docs, stratum))
    return apply_cutoffs(
        metrics, calibrate(metrics, labels, false_rejection, confidence)
    )


def filter_by_rules(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Return the documents that pass ``judge_quality``, with all their columns."""
    return exclude_documents(
        docs, judge_quality(docs, labels, **settings).filter(~F.col("kept"))
    )


def measure_texts(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``stratum``, the counts the rules use, and ``base_failed``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any repeated trigram, including its first occurrence.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars(SYMBOLS, text),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_exclamations": count_chars("!", text),
    }
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        select_keyed_texts(docs, F.col(stratum).alias("stratum"))
        .withColumn("words", extract_words(text))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("text", "words", "lines")
        .withColumn("base_failed", F.expr(base_failed_sql))
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    false_rejection: float = 0.02,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate the cutoffs and return one row per stratum where they could be certified.

    With the given ``confidence``, no stratum's ``cutoffs`` (one level per rule) reject more than
    ``false_rejection`` of its distinct good texts that pass the base rules. Each row also reports
    the test statistics: ``n_good`` holdout texts, ``n_rejected`` among them, and the ``p_value``.
    Strata with too few labels to pass the test are omitted, so only the base rules apply to them.

    ``labels`` has ``doc_id`` and ``quality``. Nulls are ignored, and the minimum is used when a
    document has several labels.
    """
    if not (0 < false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("false_rejection and confidence must lie between 0 and 1")
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    labelled = materialise(
        metrics.filter("NOT base_failed")
        .select(
            "doc_id", "stratum", "text_hash", _quantize_rule_ratios().alias("levels")
        )
        .join(doc_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    is_train = F.pmod("text_hash", F.lit(4)) == 0
    candidate_cutoffs = _propose_cutoffs(labelled.filter(is_train))
    holdout = labelled.filter(~is_train & F.col("good"))
    return materialise(
        _certify_cutoffs(holdout, candidate_cutoffs, false_rejection, 1 - confidence)
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to text metrics, which need not be the calibration data."""
    cutoffs = broadcast_if_small(
        cutoffs.select(F.col("stratum").alias("certified"), "cutoffs")
    )
    failed_rules = F.zip_with(
        F.lit(list(RULES)),
        _quantize_rule_ratios(),
        lambda rule, level: F.when(level > F.try_element_at("cutoffs", rule), rule),
    )
    return (
        metrics.join(cutoffs, F.col("stratum").eqNullSafe(F.col("certified")), "left")
        .withColumn("failed_rules", F.array_compact(failed_rules))
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("certified", "cutoffs")
    )


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF, ``P(X <= successes)``, accumulated in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc.term
            + F.log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        log_total = F.greatest(acc.total, log_term) + F.log1p(
            F.exp(-F.abs(acc.total - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = trials * math.log1p(-probability)
    counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    log_sums = F.aggregate(
        counts, F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")), add_term
    )
    return F.exp(log_sums.total)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams, found by sorting on hash and comparing neighbours."""

    def count_covered_words(trigrams: Column) -> Column:
        def find_duplicate_starts(hashes: Column) -> Column:
            return F.filter(
                trigrams.start,
                lambda _, i: (F.get(hashes, i) == F.get(hashes, i + 1))
                | (F.get(hashes, i) == F.get(hashes, i - 1)),
            )

        spans = F.transform(
            let(trigrams.hash, find_duplicate_starts),
            lambda i: F.array(i, i + 1, i + 2),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    def hash_trigram(third_word: Column, start: Column) -> Column:
        trigram_hash = F.xxhash64(
            F.get(words, start), F.get(words, start + 1), third_word
        )
        return F.struct(trigram_hash.alias("hash"), start.alias("start"))

    return let(
        F.sort_array(F.transform(F.slice(words, 3, F.size(words)), hash_trigram)),
        count_covered_words,
    )


def _quantize_rule_ratios() -> Column:
    """Return each rule's ratio rounded up to a log-scale level, in ``RULES`` order."""
    levels = (
        f"ceil({_LEVELS_PER_DOUBLING} * log2(try_divide({numerator}, {denominator})))"
        for numerator, denominator in RULES.values()
    )
    clamped = (
        f"int(least(greatest({level}, -{_TOP_LEVEL}), {_TOP_LEVEL}))"
        for level in levels
    )
    return F.expr(f"array({', '.join(clamped)})")


def _propose_cutoffs(labelled: DataFrame) -> dict[int, int]:
    """Map each rule index to its highest-gain cutoff level, omitting rules with no positive gain.

    The cutoff is the midpoint between the last accepted level and the first rejected one.
    """
    level_window = Window.partitionBy("rule").orderBy("level")
    tail_window = level_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    midpoint = F.floor((F.lag("level").over(level_window) + F.col("level")) / 2)
    best_cutoffs = (
        labelled.select("good", F.posexplode("levels").alias("rule", "level"))
        .groupBy("rule", "level")
        .agg(F.expr(f"sum(if(good, -{_GOOD_TEXT_WORTH}, 1))").alias("worth"))
        .withColumns({"gain": F.sum("worth").over(tail_window), "cutoff": midpoint})
        .filter("gain > 0 AND cutoff IS NOT NULL")
        .groupBy("rule")
        .agg(F.max_by("cutoff", F.struct("gain", "cutoff")))
    )
    return dict(best_cutoffs.collect())


def _certify_cutoffs(
    good: DataFrame,
    candidate_cutoffs: Mapping[int, int],
    false_rejection: float,
    alpha: float,
) -> DataFrame:
    """Relax the candidate cutoffs by the minimum slack that passes the test in each stratum."""
    excesses = (
        F.col("levels")[rule] - level for rule, level in candidate_cutoffs.items()
    )
    slack = F.greatest(F.lit(0), F.lit(0), *excesses)
    slack_counts = good.groupBy("stratum", slack.alias("slack")).count()
    n_strata = max(1, good.select("stratum").distinct().count())

    stratum_window = Window.partitionBy("stratum")
    n_good = F.sum("count").over(stratum_window)
    n_rejected = n_good - F.sum("count").over(stratum_window.orderBy("slack"))
    rule_names = list(RULES)
    cutoffs_sql = ", ".join(
        f"'{rule_names[rule]}', {level} + slack"
        for rule, level in candidate_cutoffs.items()
    )
    return (
        slack_counts.withColumns({"n_good": n_good, "n_rejected": n_rejected})
        .filter(F.col("n_rejected") <= false_rejection * F.col("n_good"))
        .withColumn(
            "p_value",
            binomial_tail(F.col("n_rejected"), F.col("n_good"), false_rejection),
        )
        # More slack rejects fewer texts, so the passing slack values form a contiguous range.
        .filter(F.col("p_value") <= alpha / n_strata)
        .withColumn("least", F.min("slack").over(stratum_window))
        .filter("slack = least")
        .withColumn("cutoffs", F.expr(f"cast(map({cutoffs_sql}) AS map<string, int>)"))
        .select("stratum", "cutoffs", "slack", "n_good", "n_rejected", "p_value")
    )
