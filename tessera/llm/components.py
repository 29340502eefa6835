"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import written

MAX_ROUNDS = 100


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it can reach, for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of
    a node with itself don't matter. Large and small stars take turns: each
    node's larger neighbours, then its smaller ones, are tied to the smallest
    it knows, until only stars are left. Each round is one grouped minimum and
    one join, and is written to the shared folder.
    """
    spark = links.sparkSession
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(spark, edges, "components"), None
    for _ in range(MAX_ROUNDS):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = written(spark, small.select("e.*").filter("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = now
    raise RuntimeError(f"no end after {MAX_ROUNDS} rounds")
