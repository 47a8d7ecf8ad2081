"""Exact cosine search between two embedding tables.

The candidates are written once to the shared scratch folder. Each task takes a block of queries and
reads all candidates past it, a few thousand at a time, keeping only small results: the top k per
query, or, for each true pair, how many candidates beat it. What is shuffled grows with the queries
and not with queries x candidates, and the memory of a task does not grow at all.

A single-precision matrix product decides the clear cases. Pairs too close to call are scored by one
deterministic arithmetic: vectors are scaled to unit length and products are added up dimension by
dimension in float64. A pair so gets bit-identical scores in every task, and ties stay ties.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.session import file_system, scratch_path

# Queries of one task.
BLOCK_ROWS = 8192
# Rows and columns of the largest matrix of scores.
_TILE_QUERIES, _TILE_CANDIDATES = 512, 4096


def _unit_rows(column: pa.Array) -> np.ndarray:
    m = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def pair_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b`` (unit rows), summed in a fixed order."""
    out = np.zeros(len(a))
    for d in range(a.shape[1]):
        out += a[:, d] * b[:, d]
    return out


def _margin(dim: int) -> float:
    """More than single precision can be off in a product of unit vectors."""
    return (dim + 4) * 2.0 ** -23


def _written_files(candidates: DataFrame) -> list[str]:
    path = scratch_path(candidates.sparkSession, "candidates")
    rows = candidates.select("cid", "cvec")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).inputFiles()


def _candidates(files: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and unit vectors of all written candidates, block by block."""
    for name in files:
        system, path = file_system(name)
        with system.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(_TILE_CANDIDATES, columns=["cid", "cvec"]):
                if batch.num_rows:
                    yield batch.column("cid").to_numpy(), _unit_rows(batch.column("cvec"))


def _tiles(queries: np.ndarray, files: list[str]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Single-precision scores of some queries with some candidates, and who they are, for all pairs."""
    single = queries.astype(np.float32)
    for cids, vectors in _candidates(files):
        across = np.ascontiguousarray(vectors.astype(np.float32).T)
        for low in range(0, len(queries), _TILE_QUERIES):
            some = slice(low, low + _TILE_QUERIES)
            yield some, single[some] @ across, cids, vectors


def _in_blocks(queries: DataFrame, block_rows: int, *keys: str) -> DataFrame:
    return queries.repartition(max(1, math.ceil(queries.count() / block_rows)), *keys)


def _all_rows(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
    """The rows of a task in one batch; None without any."""
    rows = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(rows).combine_chunks().to_batches()[0] if rows else None


def top_k_matches(queries: DataFrame, candidates: DataFrame, k: int,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each query (qid, qvec) the k candidates (cid, cvec) with the highest cosine.

    Ties go to the smaller candidate id. Returns (qid, rank, cid, cosine), rank from 1.
    """
    files = _written_files(candidates)

    def best_of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _all_rows(batches)
        if rows is None:
            return
        vectors = _unit_rows(rows.column("qvec"))
        best, ids = np.full((len(vectors), k), -np.inf), np.zeros((len(vectors), k), np.int64)
        for some, scores, cids, others in _tiles(vectors, files):
            least = best[some, -1]
            if scores.shape[1] >= k and np.isinf(least).any():
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k] - _margin(vectors.shape[1]))
            near = np.flatnonzero(scores >= (least - _margin(vectors.shape[1])).astype(np.float32)[:, None])
            if not len(near):
                continue
            row, column = np.divmod(near, scores.shape[1])
            row += some.start
            changed = np.unique(row)
            value = np.concatenate([pair_scores(vectors[row], others[column]), best[changed].ravel()])
            cid = np.concatenate([cids[column], ids[changed].ravel()])
            row = np.concatenate([row, np.repeat(changed, k)])
            order = np.lexsort((cid, -value, row))
            first = order[np.searchsorted(row[order], changed)[:, None] + np.arange(k)]
            best[changed], ids[changed] = value[first], cid[first]
        found = np.flatnonzero(best.ravel() > -np.inf)
        yield pa.RecordBatch.from_arrays([rows.column("qid").take(pa.array(found // k)), pa.array(ids.ravel()[found]), pa.array(best.ravel()[found])],
                                         ["qid", "cid", "cosine"])

    partial = _in_blocks(queries.select("qid", "qvec"), block_rows, "qid").mapInArrow(best_of_all, "qid long, cid long, cosine double")
    w = Window.partitionBy("qid").orderBy(F.col("cosine").desc(), F.col("cid").asc())
    return (partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("qid", F.col("rank").cast("int"), "cid", "cosine"))


def true_pair_ranks(queries: DataFrame, candidates: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rank of every true pair among all candidates of its query.

    ``queries`` has (qid, qvec, true_ids array<long>, true_vecs array<array<float>>), the ids and
    vectors of the query's true candidates. The rank is 1 plus the candidates scoring strictly
    higher plus the tied candidates with a smaller id. Returns (qid, tid, rank).
    """
    files = _written_files(candidates)

    def count_better(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _all_rows(batches)
        if rows is None:
            return
        vectors, tids = _unit_rows(rows.column("qvec")), rows.column("tid").to_numpy()
        own = pair_scores(vectors, _unit_rows(rows.column("tvec")))
        low, high = ((own + side * _margin(vectors.shape[1])).astype(np.float32) for side in (-1, 1))
        better = np.zeros(len(own), np.int64)
        for some, scores, cids, others in _tiles(vectors, files):
            above = scores > high[some, None]
            better[some] += np.count_nonzero(above, axis=1)
            row, column = np.divmod(np.flatnonzero(above ^ (scores >= low[some, None])), scores.shape[1])
            row += some.start
            exact = pair_scores(vectors[row], others[column])
            wins = (exact > own[row]) | ((exact == own[row]) & (cids[column] < tids[row]))
            better += np.bincount(row[wins], minlength=len(own))
        yield pa.RecordBatch.from_arrays([rows.column("qid"), rows.column("tid"), pa.array(better)], ["qid", "tid", "better"])

    pairs = (queries.select("qid", "qvec", F.explode(F.arrays_zip("true_ids", "true_vecs")).alias("_true"))
             .select("qid", "qvec", F.col("_true.true_ids").alias("tid"), F.col("_true.true_vecs").alias("tvec")))
    partial = _in_blocks(pairs, block_rows, "qid", "tid").mapInArrow(count_better, "qid long, tid long, better long")
    return partial.groupBy("qid", "tid").agg((F.sum("better") + 1).alias("rank"))
