"""Connected components by alternating star contractions.

Each round hangs the neighbours of a node on the least node it knows of: first the larger
neighbours (large star), then the smaller ones with the node itself (small star). The edges
shrink towards one star per component, in a number of rounds that follows the logarithm of the
longest chain. A round is two map-side-combined minimums joined back to the edges; its result is
written to the shared folder, so lineage stays one round deep and no node's neighbours are ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofdesk.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_m"))
    return (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.least("a", "_m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("_m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return moved.where("a <> b").unionByName(least.select("a", F.col("_m").alias("b"))).distinct()


def components_of_edges(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that an edge of ``edges`` (two columns of one type) ties
    to another node; the component is its least node. Loops and edges with a null are ignored."""
    a, b = edges.columns
    def state(df):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    current = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                          .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
                          .distinct(), "edges")
    before = state(current)
    while before[0]:
        current = stored(_small_star(_large_star(current)), "edges")
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node")).distinct()
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
                   .unionByName(roots.withColumn("component", F.col("node"))))


def connected_components(links: DataFrame, entity: str, key: str) -> DataFrame:
    """(entity, component) for every entity of ``links`` (entity, key) pairs; the component is
    the least entity id connected to it through shared keys, directly or through a chain."""
    links = stored(links.select(entity, key).where(
        F.col(entity).isNotNull() & F.col(key).isNotNull()).distinct(), "links")
    least = links.groupBy(key).agg(F.min(entity).alias("_least"))
    linked = components_of_edges(links.join(least, key).select(entity, "_least"))
    return (links.select(entity).distinct()
                 .join(linked.withColumnRenamed("node", entity), entity, "left")
                 .select(entity, F.coalesce("component", entity).alias("component")))
