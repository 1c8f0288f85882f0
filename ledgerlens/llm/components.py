"""Connected components of a graph of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import discard, materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b: long): the smallest node it is connected with.

    Each round moves every node to its smallest neighbour's place and keeps only
    the edges between places, so the graph shrinks fast, long chains included.
    Tables are written to the shared folder each round, and those of the round
    before go; only a yes or no comes to the driver. Edges from a node to itself are left out, and so are nodes
    without other edges.
    """
    left = materialize(_between(edges), "edges")
    places = None
    while places is None or not left.isEmpty():
        both = left.union(left.select("b", "a"))
        moved = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("place"))
        jump = moved.select(F.col("node").alias("place"), F.col("place").alias("next"))
        moved = materialize(moved.join(jump, "place").select("node", F.col("next").alias("place")), "places")
        ends = [moved.select(F.col("node").alias(n), F.col("place").alias(f"place_{n}")) for n in ("a", "b")]
        done, left = left, materialize(_between(left.join(ends[0], "a").join(ends[1], "b").select(F.col("place_a").alias("a"), F.col("place_b").alias("b"))), "edges")
        discard(done)
        if places is None:
            places = materialize(moved.withColumnRenamed("place", "component"), "places")
        else:
            then = moved.select(F.col("node").alias("component"), "place")
            done, places = places, materialize(places.join(then, "component", "left").select("node", F.coalesce("place", "component").alias("component")), "places")
            discard(done)
        discard(moved)
    discard(left)
    return places


def _between(edges: DataFrame) -> DataFrame:
    """Each edge once, without those from a node to itself."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
