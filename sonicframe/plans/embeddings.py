"""Jobs over cached clip and caption embeddings: normalisation, zero-shot scoring, retrieval."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonicframe.functions.vectors import cosine, is_finite_vector, usable_vector
from sonicframe.operators import classification as cl
from sonicframe.operators import vectors as vo
from sonicframe.operators.losses import binary_cross_entropy_sum, softmax_cross_entropy
from sonicframe.operators.manifests import MULTI_LABEL_TASK, SINGLE_LABEL_TASKS
from sonicframe.operators.similarity import top_k_matches, true_pair_ranks
from sonicframe.plans.corpus import manifest, matched_classes
from sonicframe.plans.probes import known_classes
from sonicframe.session import checkpointer, scratch_path, ship_package
from sonicframe.sources import store
from sonicframe.sources.tables import read_table, read_unique

DEFAULT_CONFIG = "cfg-1f0e77c2"
SECOND_CONFIG = "cfg-a93d5b10"
DIM = 32


def clip_vectors(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """Distinct clip vectors of one encoder configuration."""
    return (read_unique(spark, base_dir, "clip_vectors", ["clip_id", "config_id", "embedding"])
            .filter(F.col("config_id") == config))


def usable_clip_vectors(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """(clip_id, embedding) of vectors that are 32 long, finite and not all zero."""
    return clip_vectors(spark, base_dir, config).filter(usable_vector("embedding", DIM)).select("clip_id", "embedding")


def standardize_vectors(spark: SparkSession, base_dir: str, task: str = "gtzan",
                        config: str = DEFAULT_CONFIG) -> DataFrame:
    """Per-dimension z-scores fitted on the task's training clips, applied to all its clips."""
    clips = manifest(spark, base_dir).filter(F.col("task") == task).select("clip_id", "split")
    vecs = clip_vectors(spark, base_dir, config).filter(is_finite_vector("embedding", DIM))
    rows = clips.join(vecs.select("clip_id", "embedding"), "clip_id")
    stats = vo.dimension_stats(rows.filter(F.col("split") == "train")).filter(F.size("mean") > 0)
    return vo.standardize(rows, stats).select("clip_id", "split", "embedding")


def normalize_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2, softmax, log-softmax, sigmoid and tanh of every distinct clip vector."""
    rows = read_unique(spark, base_dir, "clip_vectors", ["clip_id", "config_id", "embedding"])
    return vo.vector_normalizations(rows).select("clip_id", "config_id", "l2", "softmax", "log_softmax",
                                                 "sigmoid", "tanh")


def training_clip_ids(m: DataFrame) -> DataFrame:
    """Training clips: split 'train' in tasks that have such rows, every clip in tasks without."""
    has_train = m.groupBy("task").agg(F.max((F.col("split") == "train").cast("int")).alias("_has_train"))
    j = m.join(F.broadcast(has_train), "task")
    return j.filter((F.col("split") == "train") | (F.coalesce(F.col("_has_train"), F.lit(0)) == 0)) \
        .select("clip_id")


def _mean_class_embeddings(labelled: DataFrame) -> DataFrame:
    """Class embedding = element-wise mean of its clips' vectors; (task, class_id, embedding)."""
    keyed = labelled.select(F.concat_ws("\u0001", "task", F.col("class_id").cast("string")).alias("_k"),
                            "task", "class_id", "embedding")
    means = vo.elementwise_mean(keyed.select("_k", "embedding"), "_k", "embedding")
    names = keyed.select("_k", "task", "class_id").distinct()
    return means.join(names, "_k").select("task", "class_id", "embedding")


def single_label_scores(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG):
    """Cosine of every labelled single-label clip with every class embedding of its task.

    Returns (scores, clips): scores has (clip_id, task, class_id, cand_class, cosine).
    """
    m = manifest(spark, base_dir)
    vocab = read_table(spark, base_dir, "class_vocab")
    labelled = matched_classes(m, vocab, SINGLE_LABEL_TASKS).select("clip_id", "task", "class_id")
    vecs = usable_clip_vectors(spark, base_dir, config)
    clips = labelled.join(vecs, "clip_id")
    train = clips.join(training_clip_ids(m), "clip_id", "left_semi")
    classes = _mean_class_embeddings(train)
    return cl.class_scores(clips, classes), clips


def zero_shot_classify(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """Zero-shot class of every labelled clip by cosine to per-class embeddings, softmax prob."""
    scores, clips = single_label_scores(spark, base_dir, config)
    top = cl.softmax_top1(scores)
    return clips.select("clip_id", "task", "class_id").join(top, "clip_id") \
        .select("clip_id", "task", "class_id", "pred_class", "prob")


def zero_shot_accuracy(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """Confusion counts and accuracy of zero-shot predictions per task."""
    return cl.confusion(zero_shot_classify(spark, base_dir, config)) \
        .select("task", "class_id", "pred_class", "n", "accuracy")


def zero_shot_confusion(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """How often classification by class prompts takes one class for another, per task.

    Every labelled clip with a usable vector goes to the class of its task whose prompt has the
    highest cosine with it, the lowest class_id at a tie. A class without a usable prompt is never
    predicted, but its clips count; a task without any has no rows.

    Returns task, class_id, pred_class, n, share (of the clips of class_id) and pulled: the clips of
    the task that were given pred_class and belong to another class. Clips are counted inside the
    tasks, by one matrix product for each Arrow batch. The prompts, one for each class of the
    dictionary, travel with the function.
    """
    ship_package(spark)
    vocab = read_table(spark, base_dir, "class_vocab")
    prompts = (read_unique(spark, base_dir, "prompt_vectors", ["class_id", "config_id", "embedding"])
               .filter((F.col("config_id") == config) & usable_vector("embedding", 32))
               .join(vocab.select("class_id", "task"), "class_id").select("task", "class_id", "embedding").orderBy("class_id").toPandas())
    by_task = {task: (rows["class_id"].to_numpy(), _unit_rows(np.stack(rows["embedding"]))) for task, rows in prompts.groupby("task")}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tasks = np.array(batch.column("task").to_pylist(), object)
            vectors = _unit_rows(batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1))
            true = batch.column("class_id").to_numpy()
            for task in set(tasks) & by_task.keys():
                own = tasks == task
                classes, directions = by_task[task]
                # Rounded, so that prompts of one direction tie whatever their lengths.
                best = classes[np.argmax(np.round(vectors[own] @ directions.T, 12), axis=1)]
                pairs, n = np.unique(np.stack([true[own], best], 1), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([task] * len(n)), pa.array(pairs[:, 0].astype(np.int32)), pa.array(pairs[:, 1].astype(np.int32)), pa.array(n)],
                                                 ["task", "class_id", "pred_class", "n"])

    clips = matched_classes(manifest(spark, base_dir), vocab, SINGLE_LABEL_TASKS).select("clip_id", "task", "class_id")
    scored = clips.join(usable_clip_vectors(spark, base_dir, config).select("clip_id", "embedding"), "clip_id").select("task", "class_id", "embedding")
    counts = (scored.mapInArrow(count, "task string, class_id int, pred_class int, n bigint")
              .groupBy("task", "class_id", "pred_class").agg(F.sum("n").alias("n")))
    wrong = F.when(F.col("class_id") != F.col("pred_class"), F.col("n")).otherwise(0)
    return counts.select(
        "task", "class_id", "pred_class", "n", (F.col("n") / F.sum("n").over(Window.partitionBy("task", "class_id"))).alias("share"),
        F.sum(wrong).over(Window.partitionBy("task", "pred_class")).alias("pulled"))


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def multilabel_clips(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """Multi-label clips with a usable vector and their known class ids (possibly none)."""
    m = manifest(spark, base_dir).filter(F.col("task") == MULTI_LABEL_TASK)
    codes = known_classes(m, read_table(spark, base_dir, "class_vocab"), MULTI_LABEL_TASK)
    vecs = usable_clip_vectors(spark, base_dir, config)
    return (m.select("clip_id", "split").join(vecs, "clip_id").join(codes, "clip_id", "left")
            .withColumn("classes", F.coalesce("classes", F.array().cast("array<int>"))))


def multilabel_scores(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """(clip_id, cand_class, cosine, label) for every multi-label clip and class embedding."""
    clips = multilabel_clips(spark, base_dir, config)
    train = clips.filter(F.col("split") == "train")
    per_class = train.select("clip_id", F.explode("classes").alias("class_id"), "embedding") \
        .withColumn("task", F.lit(MULTI_LABEL_TASK))
    classes = _mean_class_embeddings(per_class)
    scores = cl.class_scores(clips.withColumn("task", F.lit(MULTI_LABEL_TASK)), classes)
    return scores.withColumn("label", F.array_contains("classes", F.col("cand_class")).cast("int"))


def zero_shot_multilabel_map(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """Per-class AP and ROC AUC of cosine scores on the multi-label task, plus their means."""
    ship_package(spark)
    scores = multilabel_scores(spark, base_dir, config)
    per_class = cl.ap_auc(scores.select(F.col("cand_class").alias("class_id"), F.col("cosine").alias("score"), "label"),
                          ["class_id"], materialize=checkpointer(spark))
    return cl.with_mean_row(per_class, "class_id", ["ap", "auc"]).select("class_id", "positives", "ap", "auc")


def classification_losses(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """Soft-label cross-entropy and binary cross-entropy of zero-shot cosine logits per task."""
    single, _ = single_label_scores(spark, base_dir, config)
    single = single.select("clip_id", "task", "cand_class", "cosine",
                           (F.col("cand_class") == F.col("class_id")).cast("double").alias("t"))
    multi = multilabel_scores(spark, base_dir, config).select(
        "clip_id", F.lit(MULTI_LABEL_TASK).alias("task"), "cand_class", "cosine", F.col("label").cast("double").alias("t"))
    cells = single.unionByName(multi)
    rows = cells.groupBy("clip_id", "task").agg(
        F.array_sort(F.collect_list(F.struct("cand_class", "cosine", "t"))).alias("_c"))
    rows = rows.select("task", F.transform("_c", lambda s: s["cosine"]).alias("z"),
                       F.transform("_c", lambda s: s["t"]).alias("t"))
    return rows.groupBy("task").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(softmax_cross_entropy("z", "t")).alias("softmax_loss"),
        (F.sum(binary_cross_entropy_sum("z", "t")) / F.sum(F.size("z"))).alias("binary_loss"))


def condition_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each caption's embedding appended to every log-mel frame of its clip."""
    caps = read_unique(spark, base_dir, "caption_vectors", ["caption_id", "clip_id", "embedding"])
    spec = read_table(spark, base_dir, "spectrograms").select("clip_id", "frames")
    j = caps.join(spec, "clip_id")
    return j.select("caption_id", "clip_id",
                    F.transform("frames", lambda f: F.concat(f, F.col("embedding"))).alias("frames"))


def view_consistency(spark: SparkSession, base_dir: str, config_a: str = DEFAULT_CONFIG,
                     config_b: str = SECOND_CONFIG) -> DataFrame:
    """Mean of 4 - 4 cos between two encoder views of each clip, per task and overall."""
    a = usable_clip_vectors(spark, base_dir, config_a).withColumnRenamed("embedding", "va")
    b = usable_clip_vectors(spark, base_dir, config_b).withColumnRenamed("embedding", "vb")
    tasks = manifest(spark, base_dir).select("clip_id", "task")
    per_clip = a.join(b, "clip_id").join(tasks, "clip_id").withColumn(
        "loss", F.lit(4.0) - F.lit(4.0) * cosine("va", "vb"))
    per_task = per_clip.groupBy("task").agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("loss").alias("loss"))
    overall = per_clip.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("loss").alias("loss")) \
        .filter(F.col("n") > 0).select(F.lit("all").alias("task"), "n", "loss")
    return per_task.unionByName(overall)


def caption_top_matches(spark: SparkSession, base_dir: str, k: int = 10, config: str = DEFAULT_CONFIG) -> DataFrame:
    """The k clips with the highest cosine to every caption, exact, ties to the smaller clip id."""
    ship_package(spark)
    caps = (read_unique(spark, base_dir, "caption_vectors", ["caption_id", "clip_id", "embedding"])
            .filter(usable_vector("embedding", DIM)))
    # Captions are counted, searched and joined; copies are dropped once for all three.
    caps = checkpointer(spark)(caps)
    cands = usable_clip_vectors(spark, base_dir, config)
    top = top_k_matches(caps.select(F.col("caption_id").alias("qid"), F.col("embedding").alias("qvec")),
                        cands.select(F.col("clip_id").alias("cid"), F.col("embedding").alias("cvec")), k)
    own = caps.select(F.col("caption_id").alias("qid"), F.col("clip_id").alias("own_clip"))
    return top.join(own, "qid").select(
        F.col("qid").alias("caption_id"), "rank", F.col("cid").alias("clip_id"), "cosine",
        (F.col("cid") == F.col("own_clip")).alias("own"))


def _retrieval_summary(ranks: DataFrame, direction: str, map_col: str, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    r = F.col("rank")
    return ranks.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_queries"),
        *[(F.avg((r <= k).cast("double")) * 100.0).alias(f"r{k}") for k in (1, 5, 10, 50)],
        F.median(r.cast("double")).alias("medr"), F.avg(r.cast("double")).alias("meanr"),
        F.avg(map_col).alias("map10")).select(F.lit(direction).alias("direction"), "*")


def _retrieval_ranks(spark: SparkSession, base_dir: str, config: str) -> tuple[DataFrame, DataFrame]:
    """Per-query ranks of the captioned test clips in both directions.

    Audio to text: (qid = clip_id, rank of its best caption, ap10, n_captions); text to audio:
    (qid = caption_id, rank of its clip, ap10, n_captions of that clip). n_captions counts the
    clip's captions that take part in the search.
    """
    ship_package(spark)
    clips = (manifest(spark, base_dir).filter((F.col("task") == "audiocaps") & (F.col("split") == "test"))
             .select("clip_id").join(usable_clip_vectors(spark, base_dir, config), "clip_id"))
    caps = (read_unique(spark, base_dir, "caption_vectors", ["caption_id", "clip_id", "embedding"])
            .filter(usable_vector("embedding", DIM))
            .join(clips.select("clip_id"), "clip_id", "left_semi")
            .select("caption_id", "clip_id", "embedding"))
    # Audio to text: each clip ranks all captions; its own (a handful of) captions are the true pairs.
    own = caps.groupBy("clip_id").agg(
        F.collect_list(F.struct("caption_id", "embedding")).alias("_own"))
    a2t_q = clips.join(own, "clip_id").select(
        F.col("clip_id").alias("qid"), F.col("embedding").alias("qvec"),
        F.transform("_own", lambda s: s["caption_id"]).alias("true_ids"),
        F.transform("_own", lambda s: s["embedding"]).alias("true_vecs"))
    a2t = true_pair_ranks(a2t_q, caps.select(F.col("caption_id").alias("cid"), F.col("embedding").alias("cvec")))
    from pyspark.sql import Window
    w = Window.partitionBy("qid").orderBy("rank")
    a2t = a2t.withColumn("_hits", F.row_number().over(w))
    a2t_rows = a2t.groupBy("qid").agg(
        F.min("rank").alias("rank"),
        (F.sum(F.when(F.col("rank") <= 10, F.col("_hits") / F.col("rank")).otherwise(0.0)) / F.count(F.lit(1))).alias("ap10"),
        F.count(F.lit(1)).cast("int").alias("n_captions"))
    # Text to audio: each caption ranks all clips; its clip is the true pair.
    n_caps = a2t_rows.select(F.col("qid").alias("clip_id"), "n_captions")
    t2a_q = caps.join(clips.select("clip_id", F.col("embedding").alias("_cv")), "clip_id").select(
        F.col("caption_id").alias("qid"), F.col("embedding").alias("qvec"),
        F.array(F.col("clip_id")).alias("true_ids"), F.array(F.col("_cv")).alias("true_vecs"))
    t2a = true_pair_ranks(t2a_q, clips.select(F.col("clip_id").alias("cid"), F.col("embedding").alias("cvec")))
    t2a = (t2a.withColumn("ap10", F.when(F.col("rank") <= 10, 1.0 / F.col("rank")).otherwise(0.0))
           .join(n_caps, t2a["tid"] == n_caps["clip_id"]).drop("clip_id"))
    return a2t_rows, t2a


def retrieval_by_caption_count(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """The retrieval metrics of :func:`cross_modal_retrieval` per direction and per number of
    captions a clip has (a text-to-audio query counts its clip's captions), showing how uneven
    caption counts move the audio-to-text scores, which credit the best of a clip's captions."""
    a2t, t2a = _retrieval_ranks(spark, base_dir, config)
    return (_retrieval_summary(a2t, "a2t", "ap10", ["n_captions"])
            .unionByName(_retrieval_summary(t2a, "t2a", "ap10", ["n_captions"]))
            .select("direction", "n_captions", "n_queries", "r1", "r5", "r10", "r50", "medr", "meanr", "map10"))


def cross_modal_retrieval(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG,
                          ledger_dir: str | None = None, model: str = "cached-embeddings") -> DataFrame:
    """Audio-to-text and text-to-audio retrieval metrics on the captioned test clips.

    Ranks are exact: 1 plus the candidates scoring strictly higher plus tied candidates with a
    smaller id. One row per direction is also appended to the retrieval ledger; the columns of the
    other direction are null in it.
    """
    a2t_q_rows, t2a = _retrieval_ranks(spark, base_dir, config)
    out = _retrieval_summary(a2t_q_rows, "a2t", "ap10").unionByName(_retrieval_summary(t2a, "t2a", "ap10"))
    out = out.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else out.cache()
    ledger_dir = ledger_dir or scratch_path(spark, "retrieval-ledger")
    scores = [F.when(F.col("direction") == d, F.col(m)).alias(f"{d}_{m}")
              for d in ("a2t", "t2a") for m in ("r1", "r5", "r10", "map10")]
    store.append_rows(out.select(F.lit(model).alias("model"), F.lit("audiocaps").alias("task"), F.lit(config).alias("weight"),
                                 *scores, F.current_timestamp().alias("logged_at")), ledger_dir)
    return out


def pending_embeddings(spark: SparkSession, base_dir: str, config: str = "cfg-a93d5b10",
                       task: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Manifest clips that still lack a usable cached embedding for ``config``; written by task."""
    m = manifest(spark, base_dir)
    if task is not None:
        m = m.filter(F.col("task") == task)
    cached = (read_table(spark, base_dir, "clip_vectors")
              .filter((F.col("config_id") == config) & F.col("embedding").isNotNull()
                      & (F.size("embedding") == DIM) & ~F.exists("embedding", lambda x: F.isnan(x)))
              .select("clip_id"))
    todo = m.select("clip_id", "task", "file_name").join(cached, "clip_id", "left_anti")
    out_dir = out_dir or scratch_path(spark, "pending-embeddings")
    todo.write.partitionBy("task").parquet(out_dir)
    # Without pending clips no file is written that a schema could be read from.
    return spark.read.schema(todo.schema).parquet(out_dir).select("clip_id", "task", "file_name")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) by naive definitions
# ---------------------------------------------------------------------------------------------

_USABLE = ("{v} IS NOT NULL AND len({v}) = 32 AND list_bool_and(list_transform({v}, lambda x: NOT isnan(x) AND NOT isinf(x)))"
           " AND list_bool_or(list_transform({v}, lambda x: x <> 0))")

# Two encoder views of each clip: mean of 4 - 4 cos per task and overall.
VIEW_CONSISTENCY_SQL = """
WITH v AS (SELECT DISTINCT clip_id, config_id, embedding FROM clip_vectors),
a AS (SELECT clip_id, embedding AS va FROM v WHERE config_id = 'cfg-1f0e77c2' AND """ + _USABLE.format(v="embedding") + """),
b AS (SELECT clip_id, embedding AS vb FROM v WHERE config_id = 'cfg-a93d5b10' AND """ + _USABLE.format(v="embedding") + """),
t AS (SELECT DISTINCT clip_id, task FROM clip_manifest),
p AS (SELECT t.task, 4 - 4 * (list_dot_product(va::DOUBLE[], vb::DOUBLE[])
        / (sqrt(list_dot_product(va::DOUBLE[], va::DOUBLE[])) * sqrt(list_dot_product(vb::DOUBLE[], vb::DOUBLE[])))) AS loss
      FROM a JOIN b USING (clip_id) JOIN t USING (clip_id))
SELECT task, count(*) AS n, avg(loss) AS loss FROM p GROUP BY task
UNION ALL SELECT 'all', count(*), avg(loss) FROM p HAVING count(*) > 0
"""
