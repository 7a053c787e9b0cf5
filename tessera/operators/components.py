"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import work_path


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has an edge: ``node`` and ``component``, the least
    node it is connected to.

    Each step links a node's neighbours to the least of them, first for its greater and then
    for its smaller neighbours, until every node points straight at its component's least
    node. That takes a number of steps that grows with the logarithm of the longest path. The
    edges are written after each step, and no step gathers a node's neighbours in one place:
    the least comes from a partial aggregate and returns by a join, which Spark can split for
    nodes with very many edges. Edges with a null end are ignored.
    """
    spark = edges.sparkSession
    root = work_path(spark, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def state(frame: DataFrame) -> tuple:
        """Changes whenever a step changes the edges."""
        return tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    up = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"`{a}` is not null and `{b}` is not null")
    loops = up.where("u = v").select("u").distinct()
    now = stored(up.where("u > v").distinct(), "0")
    seen, step = state(now), 0
    while seen[0]:
        step += 1
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        now = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
               .distinct())
        now = stored(now, f"{step}-large")
        least = now.groupBy("u").agg(F.min("v").alias("m"))
        linked = now.join(least, "u")
        now = (linked.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
               .unionAll(least.select("u", F.col("m").alias("v"))).distinct())
        now = stored(now, f"{step}-small")
        before, seen = seen, state(now)
        if before == seen:
            break
    nodes = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = now.select(F.col("v").alias("node")).unionAll(loops.select("u")).distinct()
    alone = roots.join(nodes, "node", "left_anti")
    return nodes.unionAll(alone.select("node", F.col("node").alias("component")))
