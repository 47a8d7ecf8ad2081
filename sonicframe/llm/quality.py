"""Document quality by Bradley-Terry pairwise ranking.

Every pair of a document labelled good and one labelled bad is a preference. The probability that
the first wins is a logistic function of the difference of the two documents' scores, which are
linear in a few counts over the whole text, so the weights come from logistic loss on feature
differences. All pairs count: documents are added up by score, and the sums stand for their pairs.
A quantile of the scores then separates good documents from bad ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonicframe.llm.labelled import fold, labelled_ids, sigmoid
from sonicframe.llm.shared import written
from sonicframe.llm.words import NON_SPACE, hashed_words, slices, text_buffer

#: Characters counted by the features; upper-case covers ASCII, as do letters.
_CLASSES = ["!", "|", "#$%&*+<=>@[]^_{}~\\/", "0123456789", "\n", ".,;:?", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_FEATURES = len(_CLASSES) + 3
_STEPS = 16  # score steps in a unit: documents in one step are compared with others by their mean
_PART_ROWS = 50_000  # labelled documents that one task adds up


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features per text: the square roots of each character class per word (upper-case
    letters per byte), of the share of words equal to the one before, and of the share of words
    equal to the one two before, and the mean word length. Empty and null texts give zeros."""
    data, bounds = text_buffer(column)
    words, rows = hashed_words(column, NON_SPACE)
    n = np.maximum(np.diff(rows), 1)
    out = np.zeros((len(column), _FEATURES))

    def per_row(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[cuts])

    for k, chars in enumerate(_CLASSES):
        wanted = np.zeros(256, bool)
        wanted[[ord(c) for c in chars]] = True
        size = n if chars[0] != "A" else np.maximum(np.diff(bounds), 1)
        out[:, k] = np.sqrt(per_row(wanted[data], bounds) / size)
    owner = np.repeat(np.arange(len(column)), np.diff(rows))
    for k in (1, 2):
        same = np.zeros(len(words), bool)
        same[k:] = (words[k:] == words[:-k]) & (owner[k:] == owner[:-k])
        out[:, len(_CLASSES) + k - 1] = np.sqrt(per_row(same, rows) / n)
    out[:, -1] = np.diff(bounds) / n / 10 * (np.diff(rows) > 0)
    return out


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def features(text: pa.Array) -> pa.Array:
    parts = [text_features(part.column(0)) for part in slices(pa.record_batch([text], ["text"]), "text")]
    flat = np.concatenate(parts) if parts else np.zeros((0, _FEATURES))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32) * _FEATURES), pa.array(flat.ravel()))


def _strength(features: Column, weights: tuple[float, ...]) -> Column:
    return sum((F.get(features, F.lit(k)) * w for k, w in enumerate(weights)), F.lit(0.0))


@dataclass(frozen=True)
class Ranking:
    """``weights`` give a document's Bradley-Terry score; ``cut`` separates good from bad."""

    weights: tuple[float, ...]
    cut: float

    def score(self, features: Column, threshold: float) -> Column:
        """Map scores to 0..1 so that ``cut`` falls on ``threshold``."""
        return 1 / (1 + F.exp(self.cut - _strength(features, self.weights) - math.log(threshold / (1 - threshold))))


def _sums(labelled: DataFrame, scale: np.ndarray, w: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For bad and for good rows: number, sum and sum of squares and products of the scaled features, by score step."""
    size = len(w)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, size) / scale
            key = np.floor(x @ w * _STEPS) * 2 + batch.column("good").to_numpy(zero_copy_only=False)
            order = np.argsort(key, kind="stable")
            keys, first = np.unique(key[order], return_index=True)
            x = x[order]
            rows = np.concatenate([np.ones((len(x), 1)), x, (x[:, :, None] * x[:, None]).reshape(len(x), -1)], 1)
            sums = np.add.reduceat(rows, first)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([r.tobytes() for r in sums], pa.binary())], ["key", "sums"])

    found = labelled.mapInArrow(add_up, "key double, sums binary").toArrow()
    keys, back = np.unique(found.column("key").to_numpy(), return_inverse=True)
    sums = np.zeros((len(keys), 1 + size + size * size))
    np.add.at(sums, back, np.frombuffer(b"".join(found.column("sums").to_pylist())).reshape(len(back), -1))
    return [(part[:, 0], part[:, 1:size + 1], part[:, size + 1:].reshape(-1, size, size)) for part in (sums[keys % 2 == 0], sums[keys % 2 == 1])]


def _cut(scores: DataFrame, share: float) -> float:
    """The score that ``share`` of all rows are below, to a thousandth; halfway if it falls between two rows."""
    steps = scores.groupBy(F.floor(F.col("s") * 1024).alias("step")).agg(F.count("s").alias("n"), F.min("s").alias("low"), F.max("s").alias("high")).orderBy("step").collect()
    ends = np.cumsum([r.n for r in steps])
    ranks = np.stack([ends - [r.n for r in steps], ends - 1], 1).ravel()
    place = share * (ends[-1] - 1)
    return float(np.interp([math.floor(place), math.ceil(place)], ranks, [v for r in steps for v in (r.low, r.high)]).mean())


def fit_ranking(labelled: DataFrame, ridge: float = 5e-5, steps: int = 30) -> Ranking:
    """Fit on every pair of a good and a bad row of ``labelled`` (x, good) by Newton's method. Without
    both good and bad rows there is nothing to prefer: all weights are 0 and every document sits on
    the threshold."""
    spread = labelled.agg(F.count("good").alias("n"), F.count_if("good").alias("good"), *[F.stddev_pop(F.get("x", F.lit(k))) for k in range(_FEATURES)]).first()
    if spread.good in (0, spread.n):
        return Ranking((0.0,) * _FEATURES, 0.0)
    scale, w = np.array(spread[2:]) + 1e-9, np.zeros(_FEATURES)
    pairs = spread.good * (spread.n - spread.good)
    for _ in range(steps):
        (n_bad, bad, bad_squares), (n_good, good, good_squares) = _sums(labelled, scale, w)
        p = sigmoid((good @ w / n_good)[:, None] - bad @ w / n_bad)
        wrong, unsure = 1 - p, np.maximum(p * (1 - p), 1e-6)
        gradient = ((wrong.T @ n_good) @ bad - (wrong @ n_bad) @ good) / pairs + ridge * w
        across = good.T @ unsure @ bad
        squares = np.tensordot(unsure @ n_bad, good_squares, 1) + np.tensordot(unsure.T @ n_good, bad_squares, 1)
        step = np.linalg.solve((squares - across - across.T) / pairs + ridge * np.eye(len(w)), gradient)
        w = w - step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    weights = tuple(map(float, w / scale))
    return Ranking(weights, _cut(labelled.select(_strength(F.col("x"), weights).alias("s")), 1 - spread.good / spread.n))


def learn_quality(rows: DataFrame, labels: DataFrame, learn_from: Column) -> Ranking:
    """Learn from all labelled rows (doc_id, x) for which ``learn_from`` holds."""
    chosen = labelled_ids(labels, "quality", learn_from)
    labelled = rows.join(chosen, "doc_id").select("x", (F.col("label") > 0).alias("good"))
    return fit_ranking(written(labelled.repartition(labels.count() // _PART_ROWS + 1), "labelled-features"))


def _with_features(documents: DataFrame) -> DataFrame:
    return written(documents.select("doc_id", features("text").alias("x")), "text-features")


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text), learning from labels outside the held-out
    quarter. Returns doc_id, held_out, score in 0..1 and predicted (1 at ``threshold`` or more).

    Null and empty texts are scored like any other text, repeated rows each get a row, and an
    empty table gives none."""
    scored = _with_features(documents)
    ranking = learn_quality(scored, labels, fold(4) != 2)
    return (scored.select("doc_id", (fold(4) == 2).alias("held_out"), ranking.score(F.col("x"), threshold).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``documents`` that score at least ``threshold``, with all their columns."""
    ranking = learn_quality(_with_features(documents), labels, F.lit(True))
    scored = documents.withColumn("__x", features("text"))
    return scored.filter(ranking.score(F.col("__x"), threshold) >= threshold).select(*[F.col(f"`{c}`") for c in documents.columns])
