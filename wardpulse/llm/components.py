"""Connected components of a graph of any size, by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.shuffles import adaptive_lookup_join, materialize, stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has integer columns ``a`` and ``b``, in either order; self-loops, duplicates and
    nulls are ignored. Roots have no row of their own. Each iteration points a node at its
    grandparent, or links its parents instead if it has several, which halves long paths.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges = materialize(edges)
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        # A checkpoint would keep Spark's size estimate, which every join multiplies. After several
        # iterations the estimate has millions of digits and query planning hangs.
        edges = stored(
            adaptive_lookup_join(
                edges,
                min_parents,
                keys=["node", "parent"],
                spread_by=["node", "parent"],
            )
            .withColumnsRenamed({"of_node": "lowest", "of_parent": "above"})
            .selectExpr(
                "if(parent = lowest, node, lowest) AS a",
                "coalesce(above, parent) AS b",
                "parent != lowest OR above IS NOT NULL AS moved",
            )
            .filter("a != b")
            .groupBy(
                F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
            )
            .agg(F.max("moved").alias("moved")),
            "links",
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("parent").alias("root"))
