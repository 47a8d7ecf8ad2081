"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.shared import written


def _smallest(pairs: DataFrame) -> DataFrame:
    """For every node its smallest neighbour, or itself if that is smaller. Minima are taken
    before the shuffle, so a node with very many neighbours is no load on one task."""
    return pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node in ``edges`` (a, b).

    Each round links the larger neighbours of a node to its smallest neighbour, then all of the
    smaller ones, until only stars around the smallest nodes remain; the number of rounds grows
    with the logarithm of the longest path. Loops and repeated edges change nothing, edges with a
    null end are ignored, and no edges give no rows."""
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a > b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(_smallest(large), "a")
        edges = written(small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                        .select("e.*").filter("a > b").distinct(), "edges")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))
