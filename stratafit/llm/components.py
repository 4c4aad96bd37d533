"""Distributed connected components, computed without collecting the graph on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.operators.joins import lookup_join
from stratafit.storage.scratch import IterationCheckpointer, coalesce_side_table


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node. That root node has no output row.

    `pairs_df` is a two-column edge list. In each iteration, every node keeps its smallest parent, reattaches
    its other parents to it, and shortcuts to its grandparent, until only star graphs remain. A star's root
    is never a grouping key and is salted as a join key, so large components do not cause data skew.
    See Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
    """
    edges_df = pairs_df.toDF("a", "b").filter("a != b")
    edges_df = edges_df.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent", "true AS is_new"
    )
    checkpointer = IterationCheckpointer()
    while True:
        parents_df = edges_df.groupBy("node").agg(
            F.sort_array(F.collect_set("parent")).alias("parents"),
            F.max("is_new").alias("is_new"),
        )
        ranked_df = parents_df.selectExpr(
            "node",
            "is_new",
            "parents[0] AS parent",
            "posexplode(parents) AS (place, other)",
        )
        relinked_df = ranked_df.selectExpr(
            "if(place = 0, node, other) AS node",
            "parent",
            "place = 0 AS is_kept",
            "is_new",
        )
        forest_df = checkpointer.advance(coalesce_side_table(relinked_df))
        if not forest_df.filter("is_new").count():
            return forest_df.selectExpr("node", "parent AS component")
        grandparents_df = forest_df.filter("is_kept").selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        edges_df = lookup_join(forest_df, grandparents_df, "parent").selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "grandparent IS NOT NULL OR NOT is_kept AS is_new",
        )
