"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestkeep.operators.joins import lookup_join
from guestkeep.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` has the columns ``node`` and ``lower`` (a smaller node). It may contain duplicates and is read more than
    once. Each iteration reconnects a node's lower neighbours to the smallest of them and applies one pointer-jumping
    step, so paths shrink by a constant factor per iteration. Each iteration materializes one row per node, plus the
    reconnected edges, to the shared directory. Joins are salted to handle skew when many nodes share a parent.
    """
    is_branching = (F.min("lower") != F.max("lower")).alias("is_forked")
    root = F.coalesce("grandparent", "parent").alias("root")
    has_grandparent = F.col("grandparent").isNotNull().alias("has_jumped")
    while True:
        parents = edges.groupBy("node").agg(
            F.min("lower").alias("parent"), is_branching
        )
        grandparents = parents.selectExpr("node AS parent", "parent AS grandparent")
        joined = lookup_join(
            parents, grandparents, ["parent"], "left", spread_by="node"
        )
        pointers = materialize(
            joined.select("node", root, "is_forked", has_grandparent)
        )
        num_branching, num_jumps = pointers.agg(
            F.count_if("is_forked"), F.count_if("has_jumped")
        ).collect()[0]
        forest = pointers.select("node", "root")
        if not num_branching and not num_jumps:
            return forest
        if num_branching:
            branch_edges = lookup_join(
                edges, pointers.where("is_forked"), ["node"], "inner", spread_by="lower"
            )
            forest = forest.union(
                materialize(
                    branch_edges.where("lower != root")
                    .select("lower", "root")
                    .distinct()
                )
            )
        edges = forest.toDF("node", "lower")
