"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credsift.sources.sinks import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the first two columns of ``edges``;
    a component is named by its least node.

    Alternates two steps until the edges are stars: a node's larger neighbours
    are linked to its least neighbour, then its smaller ones.  Each step keeps
    components as they are and shortens paths by about half, so even a long
    chain takes few rounds.  The least neighbour is a combinable aggregate, and
    the joins that hand it back can be divided where a node has very many
    edges.  Every round's edges are written to the shared work folder.  Edges
    with a null end are ignored; an edge from a node to itself makes a
    component of one."""
    spark = edges.sparkSession
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    ends = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(
        a.isNotNull() & b.isNotNull()).distinct(), spark, "edges")
    links, mark = ends.filter("a != b"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*").filter("a != b").distinct()
        links = materialize(small, spark, "stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select("b").unionByName(ends.filter("a = b").select("b").join(
        links.select(F.col("a").alias("b")), "b", "left_anti")).distinct()
    return members.unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component")))
