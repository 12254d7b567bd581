"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the least neighbour of u, u itself included, as `root`."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.hash("u").alias("u_key"), F.least("u", "least").alias("root"))
    # The second key has Spark shuffle both sides, and so split a node with very many neighbours.
    return edges.withColumn("u_key", F.hash("u")).join(least, ["u", "u_key"]).select("u", "v", "root")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root, the least node of its component, for every node in a link.

    `links` has the columns u and v, whole numbers. Large-star and small-star steps take turns
    (Kiveris and others, 2014): each hangs neighbours onto the least node known, until only stars
    are left. Every turn is stored, so a lost executor costs one turn at most.
    """
    edges = stored(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()
        small = _with_least(large)
        small = (small.select(F.col("v").alias("u"), F.col("root").alias("v"))
                 .unionAll(small.select("u", F.col("root").alias("v"))).filter("u <> v").distinct())
        edges = stored(small, "components")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionAll(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
