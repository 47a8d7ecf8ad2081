"""Comparisons of frozen encoders and of classifiers on top of them."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.functions.columns import keyed_uniform
from sonicframe.functions.vectors import usable_vector
from sonicframe.operators import joint
from sonicframe.operators import probes as pb
from sonicframe.operators.classification import ap_auc
from sonicframe.operators.manifests import FOLD_TASKS
from sonicframe.operators.reports import run_keys
from sonicframe.plans.corpus import group_split_speakers, manifest, matched_classes
from sonicframe.plans.probes import DEFAULT_CONFIG, DIM, known_classes, labelled_clips
from sonicframe.session import checkpointer, scratch_path, ship_package
from sonicframe.sources import store
from sonicframe.sources.tables import read_table, read_unique

TASKS = ("us8k", "esc50", "gtzan", "cremad", "as20k")
_MULTI = "as20k"
#: Optimiser steps that a classifier with hidden layers may take.
STEPS = (10, 40)


def _unit(*parts: str) -> Column:
    return F.to_json(F.array(*[F.col(p).cast("string") for p in parts]))


def benchmark_clips(spark: SparkSession, base_dir: str) -> DataFrame:
    """(clip_id, task, part, classes) of every labelled clip. ``part`` is the fold in tasks with folds,
    else the split; cremad is split by whole speakers."""
    m, vocab = manifest(spark, base_dir), read_table(spark, base_dir, "class_vocab")
    single = matched_classes(m, vocab, [t for t in TASKS if t != _MULTI]).select("clip_id", "task", "split", "fold", "class_id")
    speakers = group_split_speakers(spark, base_dir).select("clip_id", F.col("split").alias("_split")).distinct()
    part = (F.when(F.col("task").isin(*FOLD_TASKS), F.col("fold").cast("string")).when(F.col("task") == "cremad", F.col("_split")).otherwise(F.col("split")))
    single = single.join(speakers, "clip_id", "left").select("clip_id", "task", part.alias("part"), F.array("class_id").alias("classes"))
    multi = (m.filter(F.col("task") == _MULTI).select("clip_id", "task", F.col("split").alias("part"))
             .join(known_classes(m, vocab, _MULTI), "clip_id", "left").withColumn("classes", F.coalesce("classes", F.array().cast("array<int>"))))
    return single.unionByName(multi).filter(F.col("part").isNotNull()).distinct()


def encoder_benchmark(spark: SparkSession, base_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Compare all encoders with cached embeddings by linear evaluation on every labelled task.

    us8k and esc50 leave out each fold in turn and average the accuracies; gtzan and cremad have a fixed
    test split; as20k has several classes per clip and is scored by the mean average precision. All
    classifiers are fitted from one pass over the training clips and tested in another. A score is null
    if nothing can be trained or tested. The row 'average' of each encoder holds the plain mean of its
    scores. Results per encoder and task are also appended to the score ledger."""
    ship_package(spark)
    vectors = read_unique(spark, base_dir, "clip_vectors", ["clip_id", "config_id", "embedding"]).filter(F.col("config_id").isNotNull())
    configs = [r[0] for r in vectors.select("config_id").distinct().orderBy("config_id").collect()]
    usable = vectors.filter(usable_vector("embedding", DIM)).select("clip_id", "config_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = checkpointer(spark)(benchmark_clips(spark, base_dir).join(usable, "clip_id").withColumn("unit", _unit("config_id", "task", "part")))
    folds = F.col("task").isin(*FOLD_TASKS)
    sums = {tuple(json.loads(unit)): s for unit, s in joint.gather(rows.filter(folds | (F.col("part") == "train"))).items()}
    classes = [r[0] for r in read_table(spark, base_dir, "class_vocab").filter(F.col("task") == _MULTI).select("class_id").distinct().collect()]
    single, multi = {}, {}
    for config, task, part in sums:
        if task == _MULTI:
            multi[json.dumps([config, task, "test"], separators=(",", ":"), ensure_ascii=False)] = joint.fit(sums[config, task, part], False, classes)
        else:
            tested = part if task in FOLD_TASKS else "test"
            learned = joint.added(s for key, s in sums.items() if key[:2] == (config, task) and key[2] != tested)
            if learned:
                single[json.dumps([config, task, tested], separators=(",", ":"), ensure_ascii=False)] = joint.fit(learned)

    place = F.from_json("unit", "array<string>")
    named = [place[0].alias("config_id"), place[1].alias("task")]
    tests = rows.filter(folds | (F.col("part") == "test"))
    sizes = tests.groupBy("config_id", "task").agg(F.count_distinct("clip_id").alias("n_test"))
    accuracy = joint.accuracies(tests.filter(F.col("task") != _MULTI), single).groupBy(*named).agg(F.avg("accuracy").alias("score"))
    precision = ap_auc(joint.scores(tests.filter(F.col("task") == _MULTI), multi), ["unit", "class_id"], materialize=checkpointer(spark))
    found = accuracy.unionByName(precision.groupBy(*named).agg(F.avg("ap").alias("score")))
    every = spark.createDataFrame([(c, t, "mAP" if t == _MULTI else "acc") for c in configs for t in TASKS], "config_id string, task string, metric string")
    results = checkpointer(spark)(every.join(sizes, ["config_id", "task"], "left").join(found, ["config_id", "task"], "left")
                                  .select("config_id", "task", "metric", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "score"))

    entries = results.filter(F.col("score").isNotNull()).select(
        F.col("config_id").alias("representation"), "task", "score", F.format_string("%s over %d test clips", "metric", "n_test").alias("report"),
        F.lit(None).cast("string").alias("weight_file"))
    keys = run_keys(entries).select("representation", "task", F.col("run_key").alias("run_id"))
    store.append_rows(entries.join(keys, ["representation", "task"]).select("run_id", "representation", "task", "score", "report", "weight_file",
                                                                          F.current_timestamp().alias("logged_at")),
                      ledger_dir or scratch_path(spark, "score-ledger"))
    average = results.groupBy("config_id").agg(F.sum("n_test").alias("n_test"), F.avg("score").alias("score"))
    return results.unionByName(average.select("config_id", F.lit("average").alias("task"), F.lit(None).cast("string").alias("metric"), "n_test", "score"))


def hidden_probe_eval(spark: SparkSession, base_dir: str, task: str = "us8k", config: str = DEFAULT_CONFIG,
                      hidden: tuple[int, ...] = (100,), seed: int = 42) -> DataFrame:
    """What hidden layers add to the linear evaluation of frozen embeddings, per fold.

    Both classifiers of a fold learn from all other folds. A tenth of those clips, drawn by their ids, is
    kept aside to choose how many optimiser steps the one with the ``hidden`` layers takes; it is then
    fitted to all of them. Accuracies are null if no other fold has clips."""
    ship_package(spark)
    rows = checkpointer(spark)(labelled_clips(spark, base_dir, task, config).filter(F.col("fold").isNotNull())
                               .withColumns({"classes": F.array("class_id"), "unit": F.col("fold").cast("string"),
                                             "aside": keyed_uniform(F.concat(F.lit(f"{seed}:aside:"), F.col("clip_id").cast("string"))) < 0.1}))
    sums = joint.gather(rows)
    others = {fold: joint.added(s for name, s in sums.items() if name != fold) for fold in sums}
    linear = joint.accuracies(rows, {fold: joint.fit(s) for fold, s in others.items() if s})
    n_classes = read_table(spark, base_dir, "class_vocab").filter(F.col("task") == task).select("class_id").distinct().count()

    def tested(fold: str) -> tuple[str, float]:
        learn = rows.filter(F.col("unit") != fold)
        known = pb.standardized(rows, learn)
        fit_set = pb.sized_fit_set(known.filter(F.col("unit") != fold).select(array_to_vector("features_arr").alias("features"), "features_arr", "label", "aside"))

        def fitted(clips: DataFrame, steps: int):
            return MultilayerPerceptronClassifier(layers=[DIM, *hidden, n_classes], seed=seed, maxIter=steps).fit(clips)

        def accuracy(model, clips: DataFrame) -> float:
            return pb.accuracy_by(pb.predict(model, clips.select("features_arr", "label")), []).first()["accuracy"] or 0.0

        kept, aside = fit_set.filter(~F.col("aside")), fit_set.filter("aside")
        steps = max(STEPS, key=lambda s: accuracy(fitted(kept, s), aside)) if not kept.isEmpty() else STEPS[0]
        result = accuracy(fitted(fit_set, steps), known.filter(F.col("unit") == fold))
        fit_set.unpersist()
        return fold, result

    with ThreadPoolExecutor(max_workers=8) as pool:
        results = list(pool.map(tested, [fold for fold, s in others.items() if s]))
    found = spark.createDataFrame(results, "unit string, hidden_accuracy double")
    return linear.join(found, "unit", "left").select(F.col("unit").cast("int").alias("fold"), "n", "hidden_accuracy", F.col("accuracy").alias("linear_accuracy"))
