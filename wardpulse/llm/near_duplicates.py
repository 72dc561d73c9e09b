"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Collapse documents with identical shingle sets into a single *member*.
2. Prune members with too many unique shingles to reach the similarity threshold.
3. Sort the remaining members' shingles by ascending frequency. Similar members must share two
   shingles in their prefixes, which reduces the Jaccard join to an overlap join on prefixes.
4. Assign large groups of near duplicates to a leader to avoid pairwise comparisons within them.
5. Generate the remaining candidate pairs with the size-aware heavy-light join, and verify each.
6. Compute connected components over the verified pairs.

No step introduces false negatives. Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.llm.components import connected_components
from wardpulse.llm.corpus import (
    Columns,
    select_keyed_texts,
    join_on_document_key,
    map_texts,
    exclude_documents,
)
from wardpulse.llm.heavy_light import find_overlapping_pairs
from wardpulse.llm.shuffles import (
    salted_lookup_join,
    salted_join,
    adaptive_lookup_join,
    materialize,
)
from wardpulse.llm.words import (
    hash_ngrams,
    arrays_to_list_array,
    sorted_unique,
    tokenize,
)
from wardpulse.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Shingles shared by more than this many members trigger leader assignment.
_CROWD = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` for each document.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle. Two documents match if their Jaccard similarity is at
    least ``percent`` percent. ``component_id`` is the smallest ID in the connected component.

    Null texts and texts without words never match. Every input row produces one output row. Rows
    that share an ID are evaluated independently on their own text. A row with a null ID matches
    normally but cannot supply the component ID. ``boundary`` is passed to
    ``find_overlapping_pairs``.
    """
    if shingle_words < 1 or not 50 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent above 50 and at most 100"
        )
    texts = select_keyed_texts(docs)
    summaries = materialize(_summarize_shingle_sets(texts, shingle_words, percent))
    members = materialize(_aggregate_distinct_sets(summaries))
    candidates = members.filter(f"100 * (size - n_private) >= {percent} * size")
    sets = materialize(_build_shingle_sets(texts, candidates, shingle_words))

    prefixes = materialize(_build_prefix_index(sets, percent))
    leader_edges = materialize(_verified(_pair_with_leaders(prefixes), sets, percent))
    leaders = broadcast_if_small(leader_edges.toDF("member", "leader"))
    entries = prefixes.join(leaders, "member", "left").selectExpr(
        "member", "nvl(leader, member) AS cluster", "token", "size", "reach"
    )
    overlap_edges = _verified(find_overlapping_pairs(entries, boundary), sets, percent)

    component_ids = materialize(
        _assign_component_ids(
            members, connected_components(leader_edges.union(overlap_edges))
        )
    )
    return adaptive_lookup_join(
        summaries, component_ids, keys=["member"], spread_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "text_hash",
        "size AS n_shingles",
        "nvl(of_member, doc_id) AS component_id",
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, with all its columns.

    Rows with the same ID and text are deduplicated. If every ID in a group is null, only those
    exact duplicates are dropped from it.
    """
    duplicates = materialize(
        find_near_duplicate_groups(docs, **settings)
        .groupBy(
            "doc_id", "text_hash", F.expr("doc_id <=> component_id").alias("stays")
        )
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_keys = duplicates.filter("stays").select("doc_id", "text_hash")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_document_key(docs, repeated_keys, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = tokenize(texts, lower=True)
    hashes = words.hashes()
    for word_hashes, ngrams in zip(
        words.by_text(hashes), words.by_text(hash_ngrams(hashes, width))
    ):
        shingles = (
            ngrams[: len(word_hashes) - width + 1]
            if len(word_hashes) >= width
            else hash_ngrams(word_hashes, width)[:1]
        )
        yield sorted_unique(shingles.view(np.int64))


def _summarize_shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each row's set hash (``member``), set ``size`` and shingle sample (``witnesses``).

    A set cannot match any other if more than ``100 - percent`` percent of its shingles are unique
    to it. Sampling 1.5 times that fraction of the hash range is enough to prove this for most sets.
    The rest are processed with their full shingle sets.
    """
    hash_cutoff = min(2**64 * 3 * (100 - percent) // 200, 2**64 - 1) - 2**63

    def summarize_batch(texts: pa.Array) -> Columns:
        sets = list(_hash_shingles(texts, width))
        return {
            "member": np.array([shingles.sum() for shingles in sets]),
            "size": [len(shingles) for shingles in sets],
            "witnesses": arrays_to_list_array(
                [shingles[shingles < hash_cutoff] for shingles in sets]
            ),
        }

    return map_texts(
        texts, summarize_batch, "member long, size long, witnesses array<long>"
    )


def _aggregate_distinct_sets(rows: DataFrame) -> DataFrame:
    """Return each distinct set's minimum ID, representative row and unique sampled shingle count."""
    unique_shingles = (
        rows.select("member", F.explode("witnesses").alias("token"))
        .groupBy("token")
        .agg(F.min("member").alias("member"), F.max("member").alias("last"))
        .filter("member = last")
        .select("member", F.lit(1).alias("private"))
    )
    return (
        rows.filter("size > 0")
        .drop("witnesses")
        .unionByName(unique_shingles, allowMissingColumns=True)
        .groupBy("member")
        .agg(
            F.max("size").alias("size"),
            F.count("private").alias("n_private"),
            F.count("text_hash").alias("n_rows"),
            F.min("doc_id").alias("first_id"),
            F.min_by("doc_id", "text_hash").alias("doc_id"),
            F.min("text_hash").alias("text_hash"),
        )
    )


def _build_shingle_sets(texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> Columns:
        return {"shingles": arrays_to_list_array(list(_hash_shingles(texts, width)))}

    member_texts = join_on_document_key(
        texts, members.select("doc_id", "text_hash", "member"), "inner"
    )
    sets = map_texts(
        member_texts.select("member", "text"), shingle_batch, "shingles array<long>"
    )
    return sets.dropDuplicates(["member"])


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index the shingles that could be the first or second common shingle of a matching pair.

    The number of shingles remaining from that position bounds the overlap, which gives the maximum
    size of a matching set (``reach``). ``oddness`` is a sort key that orders members by their
    fraction of unique shingles.
    """
    postings = sets.selectExpr(
        "member", "bigint(size(shingles)) AS size", "explode(shingles) AS token"
    )
    shared_tokens = (
        postings.groupBy("token")
        .agg(F.count("*").alias("n_facts"))
        .filter("n_facts > 1")
    )
    member_window = Window.partitionBy("member")
    remaining = F.row_number().over(
        member_window.orderBy(F.desc("frequency"), F.desc("token"))
    )
    return (
        salted_join(
            postings,
            shared_tokens.withColumn("frequency", F.col("n_facts")),
            "token",
            "member",
        )
        .withColumn("remaining", remaining.cast("long"))
        .withColumn("n_shared", F.max("remaining").over(member_window))
        .withColumn(
            "reach", F.expr(f"(remaining + 1) * {100 + percent} div {percent} - size")
        )
        .filter(
            f"100 * reach >= {percent} * size AND 100 * n_shared >= {percent} * size"
        )
        .selectExpr(
            "member",
            "token",
            "size",
            "reach",
            f"frequency > {_CROWD} AS crowded",
            "shiftleft((size - n_shared) * 1000 div size, 53) | shiftrightunsigned(member, 11)"
            " AS oddness",
        )
    )


def _pair_with_leaders(prefixes: DataFrame) -> DataFrame:
    """Pair each member ``a`` that has a frequent prefix shingle with a candidate leader ``b``.

    The leader is the member with the lowest ``oddness`` across those shingles' inverted lists.
    """
    frequent_entries = prefixes.filter("crowded").select("token", "member", "oddness")
    token_leaders = frequent_entries.groupBy("token").agg(
        F.min_by("member", "oddness").alias("head"),
        F.min("oddness").alias("head_oddness"),
        F.count("*").alias("n_facts"),
    )
    return (
        salted_join(
            frequent_entries, token_leaders.filter("n_facts > 1"), "token", "member"
        )
        .groupBy(F.col("member").alias("a"))
        .agg(F.min_by("head", "head_oddness").alias("b"))
        .filter("a != b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard similarity threshold."""
    overlap = "bigint(size(array_intersect(of_a, of_b)))"
    return (
        salted_lookup_join(
            materialize(pairs), sets, keys=["a", "b"], spread_by=["a", "b"]
        )
        .filter(
            f"{100 + percent} * {overlap} >= {percent} * (bigint(size(of_a)) + size(of_b))"
        )
        .select("a", "b")
    )


def _assign_component_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each member that has a match or represents multiple rows."""
    member_roots = roots.union(roots.select("root", "root").distinct()).toDF(
        "member", "root"
    )
    grouped_members = materialize(
        members.join(member_roots, "member", "left")
        .filter("root IS NOT NULL OR n_rows > 1")
        .selectExpr("member", "first_id", "nvl(root, member) AS root")
    )
    component_ids = grouped_members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("n_facts")
    )
    return salted_join(grouped_members, component_ids, "root", "member").select(
        "member", "component_id"
    )
