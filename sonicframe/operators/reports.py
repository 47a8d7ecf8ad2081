"""Result ledgers and training histories: run selection, run keys, score summaries,
leaderboards, history merging and early-stopping analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.functions.columns import stem


def checkpoint_runs(ledger: DataFrame, pattern: str) -> DataFrame:
    """Rows whose weight_file contains ``pattern`` literally, with the checkpoint named
    'folder/stem' and report line breaks flattened to single spaces."""
    path = F.col("weight_file")
    seg = F.split(path, "/")
    folder = F.when(F.size(seg) >= 2, F.element_at(seg, -2))
    name = F.when(folder.isNotNull(), F.concat(folder, F.lit("/"), stem(path))).otherwise(stem(path))
    return (ledger.filter(path.isNotNull() & (F.instr(path, pattern) > 0))
            .select("run_id", "representation", "task", "score", name.alias("weight"),
                    F.regexp_replace("report", r"\r\n|\r|\n", " ").alias("report"), "logged_at"))


def run_keys(ledger: DataFrame) -> DataFrame:
    """One key per distinct (representation, task, weight_file): representation_task_hash8,
    hash8 being the first 8 hex digits of SHA-256 over 'representation|task|weight_file'."""
    w = F.coalesce(F.col("weight_file"), F.lit(""))
    g = (ledger.select("representation", "task", w.alias("weight_file"))
         .groupBy("representation", "task", "weight_file").agg(F.count(F.lit(1)).cast("bigint").alias("runs")))
    settings = F.concat_ws("|", "representation", "task", "weight_file")
    h = F.substring(F.sha2(settings, 256), 1, 8)
    return g.select("representation", "task", "weight_file", h.alias("hash8"),
                    F.concat_ws("_", "representation", "task", h).alias("run_key"), "runs")


def summarize_scores(ledger: DataFrame) -> DataFrame:
    """Mean per run over reruns, then count, mean and population std of run means."""
    valid = ledger.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    per_run = valid.groupBy("representation", "task", "run_id").agg(F.avg("score").alias("_m"))
    return per_run.groupBy("representation", "task").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"), F.avg("_m").alias("mean"),
        F.stddev_pop("_m").alias("std"))


def leaderboard(scores: DataFrame, retrieval: DataFrame) -> DataFrame:
    """(model, metric, value): task scores in percent and their row average, plus retrieval
    recalls scaled by 0.01 that stay out of the average."""
    valid = scores.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    per_task = valid.groupBy(F.col("representation").alias("model"), F.col("task").alias("metric")).agg(
        F.round(F.avg("score") * 100.0, 2).alias("value"))
    avg = per_task.groupBy("model").agg(F.round(F.avg("value"), 2).alias("value")) \
        .select("model", F.lit("avg").alias("metric"), "value")
    recall_cols = [f"{d}_r{k}" for d in ("a2t", "t2a") for k in (1, 5, 10)]
    means = retrieval.groupBy("model", "task").agg(*[(F.avg(c) * 0.01).alias(c) for c in recall_cols])
    stacked = means.select("model", "task", F.explode(F.array(*[
        F.struct(F.lit(c).alias("m"), F.col(c).alias("v")) for c in recall_cols])).alias("r"))
    recalls = stacked.select("model", F.concat(F.col("task"), F.lit("_"), F.col("r.m")).alias("metric"),
                             F.col("r.v").alias("value"))
    return per_task.unionByName(avg).unionByName(recalls).filter(F.col("value").isNotNull())


def history_winners(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch, split, metric): latest logged_at, then the larger value."""
    from sonicframe.sources.store import latest_by_key
    return latest_by_key(history.select("run_id", "epoch", "split", "metric", "value", "logged_at"),
                         ["run_id", "epoch", "split", "metric"], ["logged_at", "value"])


def early_stopping(curve: DataFrame, patience: int = 10, value: str = "value",
                   run: str = "run_id", epoch: str = "epoch") -> DataFrame:
    """Best and stopping epoch per run of a (run, epoch, value) validation curve.

    An epoch improves when its value is strictly above every earlier one. The run stops at the
    first epoch ``patience`` or more epochs after the last improvement, else at its last epoch;
    the best epoch is the last improvement up to the stop (improvements only increase).
    """
    w_prev = Window.partitionBy(run).orderBy(epoch).rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy(run).orderBy(epoch).rowsBetween(Window.unboundedPreceding, 0)
    d = curve.withColumn("_prev", F.max(value).over(w_prev))
    d = d.withColumn("_imp", F.col("_prev").isNull() | (F.col(value) > F.col("_prev")))
    d = d.withColumn("_last_imp", F.max(F.when(F.col("_imp"), F.col(epoch))).over(w_upto))
    stops = d.groupBy(run).agg(
        F.min(F.when(F.col(epoch) - F.col("_last_imp") >= patience, F.col(epoch))).alias("_stop"),
        F.max(epoch).alias("_last"), F.count_distinct(epoch).cast("bigint").alias("n_epochs"))
    j = d.join(stops, run).withColumn("stop_epoch", F.coalesce("_stop", "_last").cast("int"))
    best = (j.filter(F.col("_imp") & (F.col(epoch) <= F.col("stop_epoch")))
            .groupBy(run, "stop_epoch", "n_epochs")
            .agg(F.max_by(F.struct(F.col(epoch).alias("e"), F.col(value).alias("v")), F.col(epoch)).alias("_b")))
    return best.select(run, F.col("_b.e").cast("int").alias("best_epoch"), F.col("_b.v").alias("best_srcc"),
                       "stop_epoch", "n_epochs")
