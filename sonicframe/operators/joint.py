"""Linear classifiers of many groups of clips, fitted together in closed form.

All that a linear discriminant needs to know of its training clips are the sums of the vectors'
products and the sums per class. One pass over all rows gathers them for every unit (for example each
fold of each task and encoder), and those of several units add up. The number of Spark jobs is therefore
the same for one classifier and for thousands, and leaving out one fold costs a subtraction.

Rows have ``unit`` (a name), ``embedding`` (array<double> of one length) and ``classes`` (array<int>, the
distinct classes of the clip).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Added to the variance of each standardised dimension, so that rare classes don't overfit.
RIDGE = 0.1


@dataclass(frozen=True)
class Sums:
    """``products``: the summed products of the vectors' values, a leading 1 included, with each other.
    ``members``: for each class the sum of its vectors, led by their number."""

    products: np.ndarray
    members: dict[int, np.ndarray]


@dataclass(frozen=True)
class Linear:
    """A clip's score for ``classes[k]`` is the product of its vector, led by a 1, and column k."""

    classes: np.ndarray
    weights: np.ndarray


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """For each unit of a batch its name, its vectors led by a 1, and the row and class of each label."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        vectors = np.column_stack([np.ones(len(vectors)), vectors])
        row = np.repeat(np.arange(len(vectors)), pc.list_value_length(batch.column("classes")).to_numpy(zero_copy_only=False))
        label = batch.column("classes").flatten().to_numpy(zero_copy_only=False)
        names = batch.column("unit").dictionary_encode()
        unit = names.indices.to_numpy(zero_copy_only=False)
        for k, name in enumerate(names.dictionary.to_pylist()):
            mine, labels = np.flatnonzero(unit == k), np.flatnonzero(unit[row] == k)
            yield name, vectors[mine], np.searchsorted(mine, row[labels]), label[labels]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[str, int | None], np.ndarray] = {}
    for name, vectors, row, label in _units(batches):
        sums[name, None] = sums.get((name, None), 0) + (vectors.T @ vectors).ravel()
        classes, place = np.unique(label, return_inverse=True)
        members = np.zeros((len(classes), vectors.shape[1]))
        np.add.at(members, place, vectors[row])
        for c, total in zip(classes.tolist(), members):
            sums[name, c] = sums.get((name, c), 0) + total
    yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.int32()),
                                      pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["unit", "class_id", "total"])


def gather(rows: DataFrame) -> dict[str, Sums]:
    """The sums of each unit, from one pass over ``rows``. Their size depends on the numbers of units,
    classes and dimensions, not on the number of rows."""
    parts = rows.select("unit", "embedding", "classes").mapInArrow(_gather, "unit string, class_id int, total array<double>")
    cells = parts.select("unit", "class_id", F.posexplode("total").alias("place", "x")).groupBy("unit", "class_id", "place").agg(F.sum("x").alias("x"))
    found: dict[str, dict[int | None, np.ndarray]] = {}
    whole = cells.groupBy("unit", "class_id").agg(F.array_sort(F.collect_list(F.struct("place", "x")))["x"].alias("total"))
    for unit, c, total in whole.collect():
        found.setdefault(unit, {})[c] = np.array(total)
    return {unit: Sums(sums[None].reshape(int(len(sums[None]) ** 0.5), -1), {c: v for c, v in sums.items() if c is not None}) for unit, sums in found.items()}


def added(parts: Iterable[Sums]) -> Sums | None:
    """The sums of all clips of several units, or None if there are none."""
    parts = list(parts)
    members: dict[int, np.ndarray] = {}
    for part in parts:
        for c, total in part.members.items():
            members[c] = members.get(c, 0) + total
    return Sums(sum(p.products for p in parts), members) if parts else None


def fit(sums: Sums, exclusive: bool = True, classes: Iterable[int] = (), ridge: float = RIDGE) -> Linear:
    """Linear discriminants on vectors standardised by the statistics of the same clips.

    With ``exclusive`` classes the highest score names the class of a clip. Otherwise each class is told
    from all other clips, and its scores only rank them. Those of ``classes`` without a training clip
    give every clip the score 0."""
    n = sums.products[0, 0]
    mean = sums.products[0, 1:] / n
    spread = sums.products[1:, 1:] / n - np.outer(mean, mean)
    # Rounding leaves a little variance in a constant dimension. Like MLlib, give it no weight.
    constant = np.diag(spread) <= 1e-12 * np.maximum(mean * mean, 1e-12)
    scale = np.where(constant, np.inf, np.sqrt(np.maximum(np.diag(spread), 1e-300)))
    known = sorted(sums.members)
    counts = np.array([sums.members[c][0] for c in known])
    means = np.array([(sums.members[c][1:] / sums.members[c][0] - mean) / scale for c in known]).reshape(len(known), len(mean))
    spread = spread / np.outer(scale, scale)
    if exclusive:
        spread = spread - (means * (counts / n)[:, None]).T @ means
    inner = np.linalg.inv(spread + ridge * np.eye(len(mean))) @ means.T
    constants = np.log(counts / n) - (means * inner.T).sum(1) / 2 if exclusive else np.zeros(len(known))
    weights = inner / scale[:, None]
    rest = sorted(set(classes) - set(known))
    return Linear(np.array(known + rest, np.int32), np.pad(np.vstack([constants - mean @ weights, weights]), ((0, 0), (0, len(rest)))))


def accuracies(rows: DataFrame, models: dict[str, Linear]) -> DataFrame:
    """(unit, n, accuracy) of clips with one class each, tested with the model named like their unit.
    A unit without a model has no accuracy."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for name, vectors, row, label in _units(batches):
            model = models.get(name)
            right = None if model is None else int((model.classes[np.argmax(vectors[row] @ model.weights, 1)] == label).sum())
            out.append((name, len(label), right))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))], ["unit", "n", "right"])

    counts = rows.select("unit", "embedding", "classes").mapInArrow(count, "unit string, n bigint, right bigint")
    return counts.groupBy("unit").agg(F.sum("n").alias("n"), (F.sum("right") / F.sum("n")).alias("accuracy"))


def scores(rows: DataFrame, models: dict[str, Linear]) -> DataFrame:
    """(unit, class_id, score, label) of each clip and class of the model named like its unit; ``label``
    is 1 if the clip has the class."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, vectors, row, label in _units(batches):
            if name not in models:
                continue
            model = models[name]
            order = np.argsort(model.classes)
            has = np.zeros((len(vectors), len(order)), np.int32)
            place = np.minimum(np.searchsorted(model.classes[order], label), len(order) - 1)
            hit = model.classes[order][place] == label
            has[row[hit], order[place[hit]]] = 1
            yield pa.RecordBatch.from_arrays([pa.array([name] * has.size, pa.string()), pa.array(np.tile(model.classes, len(vectors))),
                                              pa.array((vectors @ model.weights).ravel()), pa.array(has.ravel())], ["unit", "class_id", "score", "label"])

    return rows.select("unit", "embedding", "classes").mapInArrow(score, "unit string, class_id int, score double, label int")
