"""Document fingerprints using consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

Each text is treated as a weighted set in which a lowercased word has weight ``1 + ln(count)``.
Each sample in the signature selects one word and a quantised level of its weight. Two texts select
the same pair with probability equal to their generalised Jaccard similarity: the sum of the
per-term minimum weights divided by the sum of the per-term maximum weights.

For each term and sample the method needs two Gamma(2, 1) variables, ``r`` and ``c``, and a uniform
``beta``. The term's level is ``t = floor(ln(weight) / r + beta)``, its rank is
``c * exp(-r * (t - beta + 1))``, and the term with the minimum rank is selected. Here all three are
derived from exponential variables ``x``, ``y`` and ``z``: ``c = x + y``, ``r = z + ln(c / x)`` and
``beta = z / r``. They are independent and have the required distributions, and the rank simplifies
to ``x * exp(-r * t)``. This has a lower bound that needs no logarithms, so most terms can be pruned
cheaply. Pruning never changes the result.

Word counts are computed per row, and each sample is a ``min`` that is fully aggregated map-side,
so only signatures are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.corpus import text_hash, text_or_empty
from wardpulse.llm.expressions import let, extract_words

SAMPLES = 32

# Hex digits used to encode each sample. Distinct samples collide with probability 1/65,536.
_HEX_DIGITS_PER_SAMPLE = 4
_SAMPLE_MASK = 16**_HEX_DIGITS_PER_SAMPLE - 1

# Each 64-bit hash is split into three uniform variables.
_UNIFORM_BITS = 21
_UNIFORM_STEPS = 2**_UNIFORM_BITS

# Expected number of terms per sample below the rank limit. Affects performance only: about 1% of
# texts have a sample with no such term, and fall back to ranking all their terms.
_CONTENDERS = 8


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Return the ``keys`` and a hexadecimal ``fingerprint`` of each document's full text.

    Null texts and texts without words are treated as a single empty word, so they share a
    fingerprint. Keys may be null. The output has one row per distinct combination of keys and text.
    Rank ties are broken by the hash in the low bits of ``pick``.
    """
    if samples < 1:
        raise ValueError("samples must be positive")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = docs.select(
        *(F.col(key).alias(alias) for key, alias in zip(keys, key_aliases)),
        text_hash().alias("text_hash"),
        _weighted_terms(text_or_empty(), samples).alias("terms"),
    ).select(*key_aliases, "text_hash", F.inline_outer("terms"))

    min_exprs = [f"min(if(sample = {i}, pick, NULL))" for i in range(samples)]
    hex_args = ", ".join(f"{min_expr} & {_SAMPLE_MASK}" for min_expr in min_exprs)
    fingerprint = F.expr(
        f"format_string('{f'%0{_HEX_DIGITS_PER_SAMPLE}x' * samples}', {hex_args})"
    )
    return (
        _rank_sample_candidates(terms, samples)
        .groupBy(*key_aliases, "text_hash")
        .agg(fingerprint.alias("fingerprint"))
        .select(
            *(F.col(alias).alias(key) for key, alias in zip(keys, key_aliases)),
            "fingerprint",
        )
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""

    def split_samples(fingerprint: Column) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit("." * _HEX_DIGITS_PER_SAMPLE), 0)

    matches = F.array_remove(
        F.zip_with(split_samples(left), split_samples(right), lambda a, b: a == b),
        False,
    )
    return F.array_size(matches) * _HEX_DIGITS_PER_SAMPLE / F.length(left)


def _weighted_terms(text: Column, samples: int) -> Column:
    """Return the hash, weight and pruning threshold (``rank_limit``) of each distinct word."""

    def weight_sorted_hashes(hashes: Column) -> Column:
        run_ends = F.filter(
            F.sequence(F.lit(1), F.size(hashes)),
            lambda end, i: ~F.get(hashes, i).eqNullSafe(F.get(hashes, end)),
        )
        return let(run_ends, lambda run_ends: build_terms(hashes, run_ends))

    def build_terms(hashes: Column, run_ends: Column) -> Column:
        def build_term(end: Column, i: Column, limit: Column) -> Column:
            count = end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))
            weight = F.when(count == 1, 1.0).otherwise(1 + F.log(count))
            term = F.element_at(hashes, end)
            return F.struct(
                term.alias("term"), weight.alias("weight"), limit.alias("rank_limit")
            )

        distinct_terms = F.transform(run_ends, lambda end: F.element_at(hashes, end))
        return let(
            let(distinct_terms, lambda terms: _rank_upper_bound(terms, samples)),
            lambda limit: F.transform(
                run_ends, lambda end, i: build_term(end, i, limit)
            ),
        )

    hashes = let(
        F.transform(extract_words(F.lower(text)), lambda word: F.xxhash64(word)),
        lambda terms: F.when(F.size(terms) > 0, terms).otherwise(
            F.array(F.xxhash64(F.lit("")))
        ),
    )
    return let(F.sort_array(hashes), weight_sorted_hashes)


def _rank_upper_bound(terms: Column, samples: int) -> Column:
    """Return an upper bound on every sample's minimum rank, or infinity if it can't be verified.

    A rank is at most ``x = -ln(1 - u)``, so the check for each sample short-circuits at the first
    term whose ``u`` is below the cutoff.
    """

    def bound_for_cutoff(cutoff: Column) -> Column:
        def has_candidate(sample: Column) -> Column:
            return F.exists(
                terms,
                lambda term: _sample_hash(term, sample).bitwiseAND(_UNIFORM_STEPS - 1)
                < cutoff,
            )

        is_valid = (cutoff < _UNIFORM_STEPS) & F.forall(
            F.sequence(F.lit(0), F.lit(samples - 1)), has_candidate
        )
        return F.when(is_valid, -F.log(1 - cutoff / _UNIFORM_STEPS)).otherwise(math.inf)

    return let(F.ceil(_CONTENDERS * _UNIFORM_STEPS / F.size(terms)), bound_for_cutoff)


def _sample_hash(term: Column, sample: Column) -> Column:
    """Return pseudorandom bits for a (term, sample) pair, consistent across all texts."""
    return F.xxhash64(term.bitwiseXOR(sample))


def _rank_sample_candidates(terms: DataFrame, samples: int) -> DataFrame:
    """Return one row per term and ``sample`` that remains after pruning.

    ``pick`` packs the log rank into the high bits and a hash of the term, sample and level into
    the low bits.
    """

    def uniform(field_index: int) -> Column:
        step = F.shiftright("bits", _UNIFORM_BITS * field_index).bitwiseAND(
            _UNIFORM_STEPS - 1
        )
        return (step + 0.5) * (1 / _UNIFORM_STEPS)

    return (
        terms.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))))
        .withColumn("bits", _sample_hash(F.col("term"), F.col("sample")))
        .withColumns({"u": uniform(0), "v": uniform(1), "w": uniform(2)})
        # Prune by lower bound: rank >= x * exp(-z) / weight (rank = x at weight 1), and x >= u.
        .filter("if(weight = 1, u, u * w) <= rank_limit * weight")
        .withColumns({"x": -F.log(1 - F.col("u")), "y": -F.log("v"), "z": -F.log("w")})
        .withColumn("r", F.expr("z + ln((x + y) / x)"))
        .withColumn("level", F.expr("if(weight = 1, 0, floor((ln(weight) + z) / r))"))
        .withColumn("log_rank", F.expr("ln(x) - r * level"))
        .withColumn(
            "pick",
            F.expr(
                f"shiftleft(floor(log_rank * {2.0**36}D), {4 * _HEX_DIGITS_PER_SAMPLE})"
                f" | (xxhash64(term, sample, level) & {_SAMPLE_MASK})"
            ),
        )
    )
