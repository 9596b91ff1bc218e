"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.tables import stored


def _hook(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One pass over the neighbours of every node: its larger neighbours
    (``both_ways``) or it and its smaller neighbours are tied to the smallest
    node among them."""
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Read back from storage, it is joined by a shuffle of its own, of which
    # Spark can split the partition of a node with very many neighbours.
    smallest = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")), "components")
    tied = edges.join(smallest, edges["a"] == smallest["node"])
    if both_ways:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    else:
        tied = (tied.select(F.col("b").alias("a"), F.col("low").alias("b"))
                .unionByName(smallest.select(F.col("node").alias("a"), F.col("low").alias("b"))))
    return tied.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns a and b), where
    the component is named after its smallest node.

    Alternating large-star and small-star passes turn the graph into stars
    around the smallest nodes within a logarithmic number of rounds.  Every
    round is a pre-aggregated minimum and one join, so no task holds all
    neighbours of a node, and is checkpointed to the shared folder.  Nulls and
    loops carry no link.
    """
    stars = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        digest = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == before or not digest[0]:
            break
        before = digest
        stars = _hook(_hook(stars, both_ways=True), both_ways=False).checkpoint()
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
