"""Near copies among embeddings, found with a pivot-permutation index.

A vector is described by its nearest reference points (pivots), in order. Each pivot has an inverted
list of the vectors that are near it. Vectors that share enough pivots are candidates, and the
cosine decides. Lists are cut into blocks of bounded size, and pairs of blocks are compared as
matrices; what leaves a task is a count for each vector and the edges of a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.components import components
from sonicframe.llm.shared import written

_BLOCK = 1024  # vectors of one list that are compared at a time
_APART = 0.7  # pivots have a smaller cosine than this to each other
_MOST_PIVOTS = 20_000
_POSTING = "id bigint, weight bigint, unit array<double>, near array<int>, pivot int"


def choose_pivots(vectors: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Up to ``4 * sqrt(count)`` (at most 20,000) vectors that are not close to each other, by
    number of components. Only these are collected; the choice depends on a hash of the vector."""
    rows = vectors.orderBy("key_a", "key_b").limit(min(_MOST_PIVOTS, 4 * math.isqrt(count) + 4)).select("unit").toPandas()["unit"]
    out = {}
    for size in {len(v) for v in rows}:
        sample = np.stack([v for v in rows if len(v) == size])
        kept = np.zeros_like(sample)
        n = 0
        for v in sample:
            if not n or (kept[:n] @ v).max() < _APART:
                kept[n] = v
                n += 1
        out[size] = kept[:n]
    return out


def enough_nearest(pivots: int) -> int:
    """How many of its nearest pivots a vector needs, so that the share of pairs at a cosine of 0.9
    that have one in common stays level: 4 up to 500 pivots, and one more for each ten times as many
    rows, which is about three times as many pivots."""
    return 4 + max(0, math.ceil(2 * math.log10(max(pivots, 1) / 500)))


def post(vectors: DataFrame, pivots: dict[int, np.ndarray], nearest: int | None = None) -> DataFrame:
    """One row for each vector and each of its ``nearest`` pivots (by default as many as their number
    asks for). Vectors with a number of components that no pivot has share a single list."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("unit")
            sizes = units.value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows))
                x = part.column("unit").flatten().to_numpy().reshape(len(rows), size)
                found = pivots.get(int(size), np.zeros((1, size)))
                k = min(nearest or enough_nearest(len(found)), len(found))
                for low in range(0, len(rows), _BLOCK):
                    piece = part.slice(low, _BLOCK)
                    near = np.argsort(-(x[low:low + _BLOCK] @ found.T), axis=1, kind="stable")[:, :k].astype(np.int32)
                    again = piece.take(pa.array(np.repeat(np.arange(len(near)), k)))
                    order = pa.ListArray.from_arrays(pa.array(np.arange(0, k * k * len(near) + 1, k, dtype=np.int32)), pa.array(np.repeat(near, k, axis=0).ravel()))
                    yield pa.RecordBatch.from_arrays([*again.select(["id", "weight", "unit"]).columns, order, pa.array(near.ravel())], ["id", "weight", "unit", "near", "pivot"])
    return vectors.select("id", "weight", "unit").mapInArrow(lists, _POSTING)


def _compare(least: float, shared: int):
    """Compare the two blocks of a group. A pair that meets in several lists counts in that of the
    smallest pivot it shares."""
    def run(table: pa.Table) -> pa.Table:
        i, j, pivot = (table.column(c)[0].as_py() for c in ("i", "j", "pivot"))
        ids, weight, block = (table.column(c).to_numpy() for c in ("id", "weight", "block"))
        units = table.column("unit").combine_chunks()
        x = units.flatten().to_numpy().reshape(len(ids), -1)
        near = table.column("near").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        names, place = np.unique(near, return_inverse=True)
        has = np.zeros((len(ids), len(names)), np.float32)
        np.put_along_axis(has, place.reshape(near.shape), 1, 1)
        lower = has[:, names < pivot]
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        found = []
        for a in (left[k:k + _BLOCK] for k in range(0, len(left), _BLOCK)):
            for b in (right[k:k + _BLOCK] for k in range(0, len(right), _BLOCK)):
                linked = (x[a] @ x[b].T >= least) & (lower[a] @ lower[b].T == 0) & (has[a] @ has[b].T >= shared)
                linked &= ids[a][:, None] != ids[b] if i == j else True
                links[a] += linked @ weight[b]
                if i != j:
                    links[b] += linked.T @ weight[a]
                if linked.any():
                    found.append((a, b, linked))
        changed = True
        while changed:
            before = root.copy()
            for a, b, linked in found:
                top = np.iinfo(np.int64).max
                root[a] = np.minimum(root[a], np.where(linked, root[b], top).min(1))
                root[b] = np.minimum(root[b], np.where(linked, root[a][:, None], top).min(0))
            changed = (root != before).any()
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "root": root[some]})
    return run


def near_vectors(embeddings: DataFrame, least: float = 0.9, nearest: int | None = None, shared: int = 1) -> DataFrame:
    """Link all rows of ``embeddings`` (vec_id, embedding) with a cosine of ``least`` or more.

    Returns for each row vec_id, n_links (other rows linked directly), component_id (the smallest
    vec_id reachable) and kept (whether that is the row itself). Vectors that are null or empty, or
    zero, or hold a null or non-finite component link with nothing, as do rows without vec_id.
    Vectors of different length do not link. Rows with equal vectors, and so repeated rows, link with
    each other. An empty table gives no rows.

    Candidates share ``shared`` of their ``nearest`` pivots. More nearest pivots find more pairs; by
    default their number grows with that of the pivots.
    """
    v = F.col("embedding")
    doubles = F.transform(v, lambda x: x.cast("double"))
    largest = F.array_max(F.transform(doubles, F.abs))
    sound = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x)) & (largest > 0) & (largest < float("inf")) & F.col("vec_id").isNotNull()
    rows = embeddings.select("vec_id", F.coalesce(sound, F.lit(False)).alias("sound"), doubles.alias("v"), largest.alias("top"),
                             F.xxhash64("embedding").alias("key_a"), F.xxhash64(F.lit("b"), "embedding").alias("key_b"))
    # Dividing by the largest component first keeps very large and very small vectors in range.
    scaled = (rows.filter("sound").groupBy("key_a", "key_b")
                  .agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first(F.transform("v", lambda x: x / F.col("top"))).alias("v")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    vectors = written(scaled.withColumn("norm", norm).select("key_a", "key_b", "id", "weight", F.transform("v", lambda x: x / F.col("norm")).alias("unit")), "vectors")
    count = vectors.count()
    classes = vectors.select("key_a", "key_b", "id", "weight")
    if count:
        posted = written(post(vectors, choose_pivots(vectors, count), nearest), "postings")
        # One row for each pivot, and their number is bounded.
        by_list = [F.size("unit").alias("size"), F.col("pivot")]
        blocks = posted.groupBy(*by_list).agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
        placed = posted.withColumn("size", F.size("unit")).join(F.broadcast(blocks), ["size", "pivot"])
        placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        groups = pairs.select("size", "pivot", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "weight", "unit", "near")
        found = written(groups.groupBy("size", "pivot", "i", "j").applyInArrow(_compare(least, shared), "id bigint, links bigint, root bigint"), "links")
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        group = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
        classes = classes.join(links, "id", "left").join(group, "id", "left")
    else:
        classes = classes.withColumns({"links": F.lit(0), "component": F.col("id")})
    classes = classes.select("key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.filter("sound").select("vec_id", "key_a", "key_b").join(classes, ["key_a", "key_b"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
