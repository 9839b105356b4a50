"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.tables import stored


def _settled(pairs: DataFrame) -> bool:
    """Whether each ``high`` hangs on a single node, and that one on none."""
    ends = pairs.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up")), F.struct(F.col("low").alias("node"), F.lit(0).alias("up")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least"))
    return nodes.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (two columns of ids) with the smallest id it is connected to.

    Alternates two steps until all components are stars around their smallest
    node: each node hangs its larger, then its smaller neighbours on its
    smallest one. Both are a grouped minimum and a join, so no task holds the
    neighbours of a node; the minimum is stored first, because Spark splits a
    node with very many neighbours only between two shuffled tables. Returns ``node`` and ``component``; loops and edges
    with a null end are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    pairs = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    pairs = stored(pairs, "components")
    while not _settled(pairs):
        both = pairs.union(pairs.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        least = stored(least, "components")
        larger = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        larger = stored(larger, "components")
        least = stored(larger.groupBy("node").agg(F.min("near").alias("least")), "components")
        smaller = larger.join(least, "node").where("near > least").select("near", "least")
        pairs = stored(smaller.union(least).toDF("high", "low").distinct(), "components")
    roots = pairs.select("low").distinct()
    return pairs.union(roots.select("low", "low")).toDF("node", "component")
