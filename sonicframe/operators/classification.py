"""Zero-shot scoring against class embeddings, and ranking metrics (AP, ROC AUC) per class."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.operators.util import join_keys
from sonicframe.session import ship_package

# Rows that are packed at a time, and scores of one group that one task ranks at a time.
_PACKED_ROWS = 1 << 20
MAX_SCORES_PER_BLOCK = 1 << 20


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with each of ``b``. Sums run in a fixed order, so that equal vectors
    get equal scores in every task."""
    dots, na, nb = np.zeros((len(a), len(b))), np.zeros(len(a)), np.zeros(len(b))
    for k in range(a.shape[1]):
        dots += a[:, k, None] * b[:, k]
        na += a[:, k] * a[:, k]
        nb += b[:, k] * b[:, k]
    return dots / (np.sqrt(na)[:, None] * np.sqrt(nb))


def class_scores(clips: DataFrame, classes: DataFrame) -> DataFrame:
    """Cosine of every clip (clip_id, task, embedding) with every class embedding of its task.

    The class table holds one row per class of the fixed vocabulary (a few hundred rows), so it
    travels with the function that scores the clips. These are few bytes each but meet hundreds of
    classes, so they are spread over all cores whatever their size.
    """
    spark = clips.sparkSession
    ship_package(spark)
    by_task: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    found = classes.select("task", "class_id", "embedding").orderBy("class_id").toPandas()
    for task, rows in found.groupby("task"):
        by_task[task] = rows["class_id"].to_numpy(np.int32), np.stack(rows["embedding"]).astype(float)

    @F.arrow_udf("array<struct<cand_class int, cosine double>>")
    def scores(tasks: pa.Array, embeddings: pa.Array) -> pa.Array:
        names = np.array(tasks.to_pylist(), object)
        vectors = embeddings.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(names), -1)
        sizes = np.array([len(by_task[t][0]) if t in by_task else 0 for t in names], np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids, values = np.empty(ends[-1], np.int32), np.empty(ends[-1])
        for task in set(names) & by_task.keys():
            own, (numbers, directions) = np.flatnonzero(names == task), by_task[task]
            for low in range(0, len(own), 256):
                some = own[low:low + 256]
                places = ends[some][:, None] + np.arange(len(numbers))
                ids[places], values[places] = numbers, _cosines(vectors[some], directions)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(ids), pa.array(values)], ["cand_class", "cosine"]))

    spread = clips.repartition(2 * spark.sparkContext.defaultParallelism, "clip_id")
    return spread.withColumn("_scores", scores("task", "embedding")).select(*clips.columns, F.inline("_scores"))


def softmax_top1(scores: DataFrame, key: str = "clip_id") -> DataFrame:
    """Best class per clip (lowest class id on ties) and its softmax probability.

    A clip's scores are at most its task's class count, so they are gathered per clip.
    """
    g = scores.groupBy(key).agg(
        F.max("cosine").alias("_mx"),
        F.min(F.struct((-F.col("cosine")).alias("_neg"), F.col("cand_class").alias("_c"))).alias("_best"),
        F.collect_list("cosine").alias("_all"))
    denom = F.aggregate("_all", F.lit(0.0), lambda acc, v: acc + F.exp(v - F.col("_mx")))
    return g.select(key, F.col("_best._c").alias("pred_class"),
                    (F.exp(-F.col("_best._neg") - F.col("_mx")) / denom).alias("prob"))


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches, joined to tables of at least ``rows`` rows as far as they go."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def _types(df: DataFrame, names: list[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*names).schema)


def _packed(scored: DataFrame, by: list[str]) -> DataFrame:
    """One row for each group in a stretch of rows: its scores of label 0 and of label 1."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tables(batches, _PACKED_ROWS):
            code = np.zeros(len(rows), np.int64)
            for name in by:
                keys = rows[name].combine_chunks().dictionary_encode("encode")
                code = code * len(keys.dictionary) + keys.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            code, values, positive = code[order], rows["_score"].to_numpy()[order], rows["_label"].to_numpy()[order] == 1
            ends = np.append(np.flatnonzero(np.diff(code)) + 1, len(code))
            ones = np.cumsum(positive)[ends - 1]
            keys = rows.select(by).take(pa.array(order[ends - 1])).combine_chunks()
            yield from keys.append_column("negatives", _lists(values[~positive], ends - ones)).append_column("positives", _lists(values[positive], ones)).to_batches()

    return scored.mapInArrow(pack, f"{_types(scored, by)}, negatives array<double>, positives array<double>")


def _in_blocks(packed: DataFrame, by: list[str], blocks: int) -> DataFrame:
    """Cut the scores of each group at its approximate quantiles; block 0 has the lowest. The cuts
    only balance the work."""
    some = packed.select(*by, F.explode(F.filter(F.concat("negatives", "positives"), lambda x, i: i % 32 == 0)).alias("_x"))
    cuts = some.groupBy(*by).agg(F.percentile_approx("_x", [k / blocks for k in range(1, blocks)], 10 * blocks).alias("_cuts"))
    rows = join_keys(packed, F.broadcast(cuts), by)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row, bounds, parts = batch.slice(k, 1), np.array(batch["_cuts"][k].as_py()), []
                for name in ("negatives", "positives"):
                    values = np.sort(row[name].flatten().to_numpy())
                    # Equal scores have the same block.
                    parts.append(_lists(values, np.append(np.searchsorted(values, bounds, "right"), len(values))))
                keys = [row[name].take(pa.array(np.zeros(blocks, np.int64))) for name in by]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(np.arange(blocks)), *parts], [*by, "block", "negatives", "positives"])

    return rows.mapInArrow(cut, f"{_types(packed, by)}, block long, negatives array<double>, positives array<double>")


def ap_auc(scored: DataFrame, by: list[str], score: str = "score", label: str = "label",
           materialize=None, max_per_block: int = MAX_SCORES_PER_BLOCK) -> DataFrame:
    """Average precision and ROC AUC per group of (score, 0/1 label) rows.

    AP sums, over distinct scores from high to low, precision at that score times the gain in
    recall (tied scores enter together); AUC is the probability that a positive outscores a
    negative, ties counting half. Groups need at least one positive and one negative.

    Scores are packed into arrays before they are shuffled, so a row costs little more than its
    eight bytes. Groups with more than ``max_per_block`` scores are ranked in several tasks.
    The packed scores are read more than once; ``materialize`` (for example a checkpoint) saves
    computing them again.
    """
    ship_package(scored.sparkSession)
    packed = _packed(scored.select(*by, F.col(score).cast("double").alias("_score"), F.col(label).cast("int").alias("_label")), by)
    if materialize is not None:
        packed = materialize(packed)
    size = F.sum(F.size("negatives") + F.size("positives")).alias("n")
    blocks = math.ceil((packed.groupBy(*by).agg(size).agg(F.max("n")).first()[0] or 0) / max_per_block)
    parts = _in_blocks(packed, by, blocks) if blocks > 1 else packed.withColumn("block", F.lit(0))
    totals = parts.groupBy(*by, "block").agg(F.sum(F.size("positives")).alias("p"), F.sum(F.size("negatives")).alias("n"))
    higher = Window.partitionBy(*by).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*by, "block", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_before") for c in ("p", "n")])

    def sums(rows: pa.Table) -> pa.Table:
        negatives, positives = (np.sort(rows[c].combine_chunks().flatten().to_numpy()) for c in ("negatives", "positives"))
        p_before, n_before = rows["p_before"][0].as_py(), rows["n_before"][0].as_py()
        values, p = np.unique(positives, return_counts=True)
        tp = p_before + np.cumsum(p[::-1])[::-1]
        below, upto = (np.searchsorted(negatives, values, side) for side in ("left", "right"))
        precision = tp / (tp + n_before + len(negatives) - below)
        outscored = float(p_before) * len(negatives) + (p * (below + upto) / 2).sum()
        terms = {"P": len(positives), "N": len(negatives), "_ap_num": float((p * precision).sum()), "_auc_num": float(outscored)}
        found = rows.select(by).slice(0, 1)
        for name, value in terms.items():
            found = found.append_column(name, pa.array([value]))
        return found

    per = (join_keys(parts, F.broadcast(before), [*by, "block"]).groupBy(*by, "block")
           .applyInArrow(sums, f"{_types(packed, by)}, P long, N long, _ap_num double, _auc_num double")
           .groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("P", "N", "_ap_num", "_auc_num")]))
    return (per.filter((F.col("P") > 0) & (F.col("N") > 0))
            .select(*by, F.col("P").cast("bigint").alias("positives"),
                    (F.col("_ap_num") / F.col("P")).alias("ap"),
                    (F.col("_auc_num") / (F.col("P") * F.col("N"))).alias("auc")))


def with_mean_row(per_class: DataFrame, key: str, metrics: list[str]) -> DataFrame:
    """Append a row with null ``key`` holding the unweighted mean of each metric."""
    mean = per_class.agg(*[F.avg(m).alias(m) for m in metrics]).select(
        F.lit(None).cast(per_class.schema[key].dataType).alias(key),
        *[F.lit(None).cast("bigint").alias(c) for c in per_class.columns if c not in metrics and c != key],
        *metrics)
    return per_class.unionByName(mean)


def confusion(pred: DataFrame) -> DataFrame:
    """(task, class_id, pred_class) counts with the task's accuracy."""
    counts = pred.groupBy("task", "class_id", "pred_class").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    acc = pred.groupBy("task").agg(F.avg((F.col("class_id") == F.col("pred_class")).cast("double")).alias("accuracy"))
    return counts.join(F.broadcast(acc), "task")

