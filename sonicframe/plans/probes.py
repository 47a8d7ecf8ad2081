"""Linear evaluation of frozen clip embeddings: fixed-split, leave-one-fold-out and multi-label
probes, with embeddings cached per configuration and split and scores appended to a ledger."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonicframe.functions.columns import strip_ws
from sonicframe.functions.vectors import usable_vector
from sonicframe.operators import classification as cl
from sonicframe.operators import probes as pb
from sonicframe.operators.manifests import label_codes
from sonicframe.operators.reports import run_keys
from sonicframe.plans.corpus import manifest, matched_classes
from sonicframe.session import checkpointer, scratch_path, ship_package
from sonicframe.sources import store
from sonicframe.sources.tables import read_table, read_unique

DEFAULT_CONFIG = "cfg-1f0e77c2"
DIM = 32


def cache_embeddings(spark: SparkSession, rows: DataFrame, cache_dir: str, config: str) -> DataFrame:
    """Write probe inputs under ``cache_dir`` partitioned by config and split, and read them
    back, so every later fit scans the cached rows instead of recomputing the joins."""
    rows.withColumn("config_id", F.lit(config)).write \
        .partitionBy("config_id", "split").parquet(cache_dir)
    return spark.read.parquet(cache_dir).filter(F.col("config_id") == config).drop("config_id")


def class_index(vocab: DataFrame, task: str) -> DataFrame:
    """(class_id, label): the task's classes numbered from 0 in class id order. One task's
    vocabulary is small, so the single-partition numbering is cheap."""
    return (vocab.filter(F.col("task") == task).select("class_id")
            .withColumn("label", F.dense_rank().over(Window.orderBy("class_id")) - 1))


def labelled_clips(spark: SparkSession, base_dir: str, task: str, config: str) -> DataFrame:
    """(clip_id, split, fold, label index, embedding) of a single-label task's usable clips."""
    m = manifest(spark, base_dir)
    vocab = read_table(spark, base_dir, "class_vocab")
    rows = matched_classes(m, vocab, [task]).drop("label")
    idx = class_index(vocab, task)
    vecs = (read_unique(spark, base_dir, "clip_vectors", ["clip_id", "config_id", "embedding"])
            .filter((F.col("config_id") == config) & usable_vector("embedding", DIM))
            .select("clip_id", F.transform("embedding", lambda x: x.cast("double")).alias("embedding")))
    return (rows.join(F.broadcast(idx), "class_id").join(vecs, "clip_id")
            .select("clip_id", "split", "fold", "class_id", F.col("label").cast("double").alias("label"),
                    "embedding"))


def _ledger_row(spark: SparkSession, representation: str, task: str, score: float, report: str):
    row = spark.createDataFrame([(representation, task, float(score), report, None)],
                                "representation string, task string, score double, report string, weight_file string")
    keyed = row.join(run_keys(row).select("representation", "task", F.col("run_key").alias("run_id")),
                     ["representation", "task"])
    return keyed.select("run_id", "representation", "task", "score", "report", "weight_file",
                        F.current_timestamp().alias("logged_at"))


def linear_probe_eval(spark: SparkSession, base_dir: str, task: str = "gtzan", config: str = DEFAULT_CONFIG,
                      ledger_dir: str | None = None, cache_dir: str | None = None) -> DataFrame:
    """Fixed-split linear evaluation: accuracy per split of a probe chosen on validation."""
    rows = labelled_clips(spark, base_dir, task, config).filter(F.col("split").isin("train", "valid", "test"))
    rows = cache_embeddings(spark, rows, cache_dir or scratch_path(spark, "probe-cache"), config)
    train = rows.filter(F.col("split") == "train")
    feats = pb.standardized(rows, train).select("clip_id", "split", "label", "features_arr").cache()
    n_classes = read_table(spark, base_dir, "class_vocab").filter(F.col("task") == task).count()
    fit_set = pb.sized_fit_set(feats.filter(F.col("split") == "train").select("features_arr", "label"))
    valid = feats.filter(F.col("split") == "valid")

    def try_reg(reg):
        model = pb.fit_linear(fit_set, n_classes, reg)
        acc = pb.accuracy_by(pb.predict(model, valid), []).first()
        return (acc["accuracy"] if acc and acc["accuracy"] is not None else -1.0), reg, model

    with ThreadPoolExecutor(max_workers=len(pb.REG_GRID)) as pool:
        results = list(pool.map(try_reg, pb.REG_GRID))
    best = max(results, key=lambda r: (r[0], -r[1]))
    fit_set.unpersist()
    out = pb.accuracy_by(pb.predict(best[2], feats), ["split"]).checkpoint(eager=True)
    test = out.filter(F.col("split") == "test").first()
    if test is not None:
        store.append_rows(_ledger_row(spark, config, task, test["accuracy"], f"linear probe regParam={best[1]}"),
                          ledger_dir or scratch_path(spark, "score-ledger"))
    feats.unpersist()
    return out.select("split", "n", "accuracy")


def _fold_rows(spark: SparkSession, base_dir: str, task: str, config: str):
    """Cached labelled clips of a fold task, its (at most ten) fold numbers and class count."""
    rows = labelled_clips(spark, base_dir, task, config).filter(F.col("fold").isNotNull()).cache()
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    n_classes = read_table(spark, base_dir, "class_vocab").filter(F.col("task") == task).count()
    return rows, folds, n_classes


def _held_out_predictions(rows: DataFrame, fold: int, n_classes: int, seed: int) -> DataFrame:
    """Predictions on ``fold`` of a probe fitted on the other folds, each standardised by the
    training folds' statistics. The fit set is cached while the optimiser iterates over it."""
    train = rows.filter(F.col("fold") != fold)
    test = rows.filter(F.col("fold") == fold)
    feats = pb.standardized(train.unionByName(test), train)
    fit_set = pb.sized_fit_set(feats.filter(F.col("fold") != fold).select("features_arr", "label"))
    model = pb.fit_linear(fit_set, n_classes, seed=seed)
    fit_set.unpersist()
    return pb.predict(model, feats.filter(F.col("fold") == fold))


def probe_confusion_by_fold(spark: SparkSession, base_dir: str, task: str = "us8k", config: str = DEFAULT_CONFIG,
                            repeats: int = 1, first_seed: int = 42) -> DataFrame:
    """Confusion counts of the leave-one-fold-out probe, kept for every fold and repeat.

    Rows (fold, repeat, class_id, predicted_class_id, n): how many test clips of a class the
    probe trained on the other folds assigned to each class. The fits are those of
    :func:`cross_validate_probe` (same seeds); the counts of all folds are computed in one job.
    """
    rows, folds, n_classes = _fold_rows(spark, base_dir, task, config)
    classes = class_index(read_table(spark, base_dir, "class_vocab"), task)

    def one(job):
        fold, rep = job
        pred = _held_out_predictions(rows, fold, n_classes, first_seed + rep)
        return (pred.groupBy("class_id", "prediction").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
                .select(F.lit(fold).cast("int").alias("fold"), F.lit(rep + 1).cast("int").alias("repeat"), "*"))

    jobs = [(f, r) for r in range(repeats) for f in folds]
    if not jobs:
        rows.unpersist()
        return spark.createDataFrame([], "fold int, repeat int, class_id int, predicted_class_id int, n bigint")
    with ThreadPoolExecutor(max_workers=8) as pool:
        parts = list(pool.map(one, jobs))
    counts = reduce(DataFrame.unionByName, parts)
    predicted = classes.select(F.col("label").cast("int").alias("prediction"),
                               F.col("class_id").alias("predicted_class_id"))
    out = (counts.join(F.broadcast(predicted), "prediction", "left")
           .select("fold", "repeat", "class_id", "predicted_class_id", "n")).checkpoint(eager=True)
    rows.unpersist()
    return out


def cross_validate_probe(spark: SparkSession, base_dir: str, task: str = "us8k", config: str = DEFAULT_CONFIG,
                         repeats: int = 3, first_seed: int = 42) -> DataFrame:
    """Leave-one-fold-out accuracy per (fold, repeat), per-repeat fold means, and their mean
    and population std over repeats."""
    rows, folds, n_classes = _fold_rows(spark, base_dir, task, config)

    def one(job):
        fold, rep = job
        pred = _held_out_predictions(rows, fold, n_classes, first_seed + rep)
        acc = pb.accuracy_by(pred, []).first()
        return fold, rep + 1, acc["n"], acc["accuracy"]

    jobs = [(f, r) for r in range(repeats) for f in folds]
    with ThreadPoolExecutor(max_workers=8) as pool:
        results = list(pool.map(one, jobs))
    rows.unpersist()
    per_fold = spark.createDataFrame(results, "fold int, repeat int, n bigint, accuracy double")
    per_repeat = per_fold.groupBy("repeat").agg(F.sum("n").cast("bigint").alias("n"),
                                                F.avg("accuracy").alias("accuracy"))
    overall = per_repeat.agg(F.sum("n").cast("bigint").alias("n"), F.avg("accuracy").alias("accuracy"),
                             F.stddev_pop("accuracy").alias("std"))
    return (per_fold.withColumn("std", F.lit(None).cast("double"))
            .unionByName(per_repeat.select(F.lit(None).cast("int").alias("fold"), "repeat", "n", "accuracy",
                                           F.lit(None).cast("double").alias("std")))
            .unionByName(overall.select(F.lit(None).cast("int").alias("fold"), F.lit(None).cast("int").alias("repeat"),
                                        "n", "accuracy", "std")))


def known_classes(m: DataFrame, vocab: DataFrame, task: str) -> DataFrame:
    """(clip_id, classes): the classes whose codes the label of a multi-label clip lists, each once.
    Codes match exactly, case included; clips without a known code have no row."""
    mids = vocab.filter(F.col("task") == task).select(strip_ws("mid").alias("_code"), "class_id")
    listed = (m.filter((F.col("task") == task) & F.col("label").isNotNull())
              .select("clip_id", F.explode(label_codes()).alias("_code")))
    return (listed.join(F.broadcast(mids), "_code")
            .groupBy("clip_id").agg(F.array_sort(F.collect_set("class_id")).alias("classes")))


def multilabel_clips(spark: SparkSession, base_dir: str, task: str, config: str) -> DataFrame:
    """(clip_id, split, labels array<int> of known class ids, embedding) of a multi-label task."""
    m = manifest(spark, base_dir).filter((F.col("task") == task) & F.col("split").isin("train", "valid", "test"))
    codes = known_classes(m, read_table(spark, base_dir, "class_vocab"), task).withColumnRenamed("classes", "labels")
    vecs = (read_unique(spark, base_dir, "clip_vectors", ["clip_id", "config_id", "embedding"])
            .filter((F.col("config_id") == config) & usable_vector("embedding", DIM))
            .select("clip_id", F.transform("embedding", lambda x: x.cast("double")).alias("embedding")))
    return (m.select("clip_id", "split").join(vecs, "clip_id").join(codes, "clip_id", "left")
            .withColumn("labels", F.coalesce("labels", F.array().cast("array<int>"))))


def multilabel_probe_eval(spark: SparkSession, base_dir: str, task: str = "as20k",
                          config: str = DEFAULT_CONFIG, reg: float = 0.01) -> DataFrame:
    """Per-class average precision on test of one sigmoid probe per class, and the mean AP. Every class
    with a positive and a negative test clip has a row."""
    ship_package(spark)
    rows = multilabel_clips(spark, base_dir, task, config)
    rows = cache_embeddings(spark, rows, scratch_path(spark, "multilabel-cache"), config)
    train = rows.filter(F.col("split") == "train")
    feats = pb.standardized(rows, train).select("clip_id", "split", "labels", "features_arr")
    test = feats.filter(F.col("split") == "test")
    pos_train = feats.filter(F.col("split") == "train").select(F.explode("labels").alias("c")).distinct()
    test_counts = test.select(F.explode("labels").alias("c")).groupBy("c").count()
    n_test = test.count()
    scorable = test_counts.filter(F.col("count") < n_test)
    # Nothing is known about a class without training clips. All its scores are equal, so its average
    # precision is its share of the test clips.
    unknown = scorable.join(pos_train, "c", "left_anti").select(
        F.col("c").alias("class_id"), F.col("count").alias("positives"), (F.col("count") / n_test).alias("ap"))
    classes = [r["c"] for r in scorable.join(pos_train, "c").select("c").orderBy("c").collect()]
    if not classes:
        return cl.with_mean_row(unknown, "class_id", ["ap"]).select("class_id", "positives", "ap")
    models = pb.fit_binary_probes(feats.filter(F.col("split") == "train"), classes, reg)
    scores = pb.binary_scores(models, test)
    per_class = cl.ap_auc(scores, ["class_id"], materialize=checkpointer(spark)).select("class_id", "positives", "ap")
    return cl.with_mean_row(per_class.unionByName(unknown), "class_id", ["ap"]).select("class_id", "positives", "ap")
