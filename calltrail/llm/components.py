"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), both of type long.

    The component is its smallest node. Large-star links each node's larger neighbours
    to its smallest neighbour, small-star its smaller ones; alternating the two ends in
    stars (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each
    step is a join that Spark splits where a node has very many neighbours, and each
    round is written to the shared folder.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(edges.distinct(), "edges"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "smallest")
        edges = stored(both.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "large-star")

        smallest = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "smallest")
        linked = edges.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
        edges = stored(linked.select("edge.*").where("a != b").distinct(), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.toDF("node", "component").union(roots)
        before = now
