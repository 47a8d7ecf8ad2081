"""Jobs that build, check, split and sample the clip corpus and its label vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.functions.columns import strip_ws
from sonicframe.operators import manifests as mf
from sonicframe.operators import splits as sp
from sonicframe.session import scratch_path
from sonicframe.sources.tables import read_table


def manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned task manifest of the raw clip list (not written)."""
    return mf.task_manifest(read_table(spark, base_dir, "clip_manifest"))


def build_task_manifest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise the raw clip list into the common task manifest and write it partitioned by task."""
    out_dir = out_dir or scratch_path(spark, "task-manifest")
    manifest(spark, base_dir).write.partitionBy("task").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*mf.MANIFEST_COLUMNS)


def validate_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, class, fold-domain and non-empty-split checks per task."""
    return mf.validate_manifest(manifest(spark, base_dir), read_table(spark, base_dir, "class_vocab"))


def manifest_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and shares per task, split, fold and class, plus class and fold counts."""
    return mf.manifest_profile(manifest(spark, base_dir))


def path_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label folder, split folder, fold, stem and source id parsed from every clip path."""
    return mf.path_fields(read_table(spark, base_dir, "clip_manifest"))


def fold_holdout_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every leave-one-fold-out assignment of the fold tasks."""
    return mf.fold_assignments(manifest(spark, base_dir)).select("task", "holdout", "clip_id", "fold", "split")


def group_split_speakers(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """cremad clips split 70/15/15 by whole speakers."""
    rows = manifest(spark, base_dir).filter((F.col("task") == "cremad") & F.col("speaker").isNotNull())
    return sp.group_split(rows.select("clip_id", "speaker"), "speaker", seed).select("clip_id", "speaker", "split")


def holdout_valid_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Exactly a tenth of each task's training clips moved to validation."""
    rows = manifest(spark, base_dir).filter(F.col("split") == "train").select("clip_id", "task")
    return sp.holdout_split(rows, seed, 0.1).select("clip_id", "task", "split")


def covering_valid_split(spark: SparkSession, base_dir: str, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """A validation split of the single-label tasks that contains every training class."""
    m = manifest(spark, base_dir).filter(F.col("task").isin(*mf.SINGLE_LABEL_TASKS) & F.col("label").isNotNull())
    rows = m.filter((F.col("task") != "gtzan") | (F.col("split") == "train")).select("clip_id", "task", "label")
    return sp.covering_split(rows, "label", seed, fraction).select("clip_id", "task", "label", "split")


def class_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each (task, split) contains every class of the task's training rows."""
    m = manifest(spark, base_dir).filter(F.col("label").isNotNull() & F.col("split").isNotNull())
    return sp.class_coverage(m.withColumn("labs", mf.row_labels()))


def label_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-task label indices in code-point order for the single-label tasks."""
    return mf.label_vocabulary(manifest(spark, base_dir))


def multi_hot_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 label vectors over each task's training vocabulary, with unseen labels."""
    return mf.multi_hot(manifest(spark, base_dir))


def class_name_lookup(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Multi-label class codes replaced by class ids and display names."""
    return mf.class_lookup(manifest(spark, base_dir), read_table(spark, base_dir, "class_vocab"), strict)


def class_prompts(spark: SparkSession, base_dir: str, template: str = "the sound of {}") -> DataFrame:
    """One zero-shot text prompt per class."""
    return mf.class_prompts(read_table(spark, base_dir, "class_vocab"), template)


def audioset_sample_weights(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inverse-class-frequency sampling weights of the multi-label training clips, written out."""
    out_dir = out_dir or scratch_path(spark, "sample-weights")
    weights = mf.sample_weights(manifest(spark, base_dir))
    weights.write.parquet(out_dir)
    return spark.read.parquet(out_dir).select("clip_id", "file_name", "weight")


def attach_rated_media(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rated row paired with its clip file in the manifest."""
    return mf.rated_media(read_table(spark, base_dir, "rated_pairs"), manifest(spark, base_dir))


def rated_clip_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated rows with and without a clip in the manifest, per split."""
    return mf.rated_availability(read_table(spark, base_dir, "rated_pairs"),
                                 read_table(spark, base_dir, "clip_manifest"))


def link_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captions joined to clip files by the source id in the file name."""
    return mf.link_captions(read_table(spark, base_dir, "clip_captions"), manifest(spark, base_dir))


def group_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clip's captions collected into one ordered list."""
    return mf.group_captions(read_table(spark, base_dir, "clip_captions"))


def sample_clips(spark: SparkSession, base_dir: str, n: int = 10000, seed: int = 42,
                 task: str | None = None) -> DataFrame:
    """min(n, clips) distinct clips drawn without replacement by keyed draw."""
    m = manifest(spark, base_dir)
    if task is not None:
        m = m.filter(F.col("task") == task)
    out = sp.sample_n(m.select("clip_id", "task"), n, seed)
    return out.select("clip_id", "task", F.col("rank").cast("int").alias("rank"))


def weighted_clip_sample(spark: SparkSession, base_dir: str, n: int = 200000, seed: int = 42) -> DataFrame:
    """n multi-label training clips drawn without replacement in proportion to their weights."""
    weights = mf.sample_weights(manifest(spark, base_dir)).select("clip_id", "weight")
    out = sp.weighted_sample(weights, "weight", n, seed)
    return out.select("clip_id", "weight", F.col("rank").cast("int").alias("rank"))


def matched_classes(m: DataFrame, vocab: DataFrame, tasks) -> DataFrame:
    """Clips of ``tasks`` whose label matches a class display name (trimmed, case ignored)."""
    v = vocab.select("task", F.lower(strip_ws("display_name")).alias("_name"), "class_id")
    rows = m.filter(F.col("task").isin(*tasks) & F.col("label").isNotNull()) \
        .withColumn("_name", F.lower(strip_ws("label")))
    return rows.join(F.broadcast(v), ["task", "_name"], "inner").drop("_name")


def balanced_batches(spark: SparkSession, base_dir: str, task: str = "esc50", size: int = 32,
                     n_batches: int = 100, seed: int = 42) -> DataFrame:
    """Class-balanced training batches of one task."""
    m = manifest(spark, base_dir)
    members = matched_classes(m, read_table(spark, base_dir, "class_vocab"), [task])
    if task not in mf.FOLD_TASKS:
        members = members.filter(F.col("split") == "train")
    return sp.balanced_batches(members.select("clip_id", "class_id"), "class_id", size, n_batches, seed)


def epoch_batches(spark: SparkSession, base_dir: str, size: int = 12, epochs: int = 3,
                  tail: str = "drop", seed: int = 42) -> DataFrame:
    """Shuffled training batches of the rated pairs per epoch."""
    from sonicframe.plans.rating import training_rows
    rows = (training_rows(read_table(spark, base_dir, "rated_pairs"))
            .filter(F.col("bucket").isNotNull()).select("pair_id").distinct())
    return sp.epoch_batches(rows, size, epochs, tail, seed)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) by naive definitions
# ---------------------------------------------------------------------------------------------

_KEYED_U = "((('0x' || substr(md5({key}), 1, 8))::UBIGINT + 0.5) / 4294967296.0)"

_MANIFEST_CTE = """
m AS (
  SELECT clip_id, task,
    regexp_replace(regexp_replace(regexp_replace(file_name, '^\\s+|\\s+$', '', 'g'), '^/+', ''), '^\\s+|\\s+$', '', 'g')
      AS file_name,
    regexp_replace(label, '^\\s+|\\s+$', '', 'g') AS label,
    CASE WHEN split IN ('train', 'test') THEN split
         WHEN lower(regexp_replace(split, '^\\s+|\\s+$', '', 'g')) IN ('valid', 'validation', 'val') THEN 'valid' END
      AS split,
    fold, speaker, sample_rate, channels, duration_s
  FROM (SELECT DISTINCT * FROM clip_manifest))
"""

# The cleaned task manifest.
BUILD_TASK_MANIFEST_SQL = "WITH " + _MANIFEST_CTE + """
SELECT clip_id, task, file_name, label, split, fold, speaker, sample_rate, channels, duration_s FROM m
"""

# Label indices in code-point order per single-label task.
LABEL_VOCABULARY_SQL = "WITH " + _MANIFEST_CTE + """,
r AS (SELECT clip_id, task, label FROM m WHERE task IN ('us8k', 'esc50', 'gtzan', 'cremad') AND label IS NOT NULL),
v AS (SELECT task, label, (dense_rank() OVER (PARTITION BY task ORDER BY label COLLATE "C") - 1)::INTEGER AS label_index
      FROM (SELECT DISTINCT task, label FROM r)),
n AS (SELECT task, count(*)::INTEGER AS n_labels FROM v GROUP BY task)
SELECT r.clip_id, r.task, r.label, v.label_index, n.n_labels FROM r JOIN v USING (task, label) JOIN n USING (task)
"""

# A tenth of each task's training clips to validation by keyed draw.
HOLDOUT_VALID_SPLIT_SQL = "WITH " + _MANIFEST_CTE + """,
t AS (SELECT clip_id, task, """ + _KEYED_U.format(key="'42:holdout:' || clip_id::VARCHAR") + """ AS u
      FROM m WHERE split = 'train'),
p AS (SELECT *, row_number() OVER (PARTITION BY task ORDER BY u, clip_id) AS pos,
             count(*) OVER (PARTITION BY task) AS n FROM t)
SELECT clip_id, task, CASE WHEN pos <= floor(n / 10) THEN 'valid' ELSE 'train' END AS split FROM p
"""

# Whole-speaker 70/15/15 split of cremad.
GROUP_SPLIT_SPEAKERS_SQL = "WITH " + _MANIFEST_CTE + """,
c AS (SELECT clip_id, speaker FROM m WHERE task = 'cremad' AND speaker IS NOT NULL),
g AS (SELECT speaker, row_number() OVER (ORDER BY """ + _KEYED_U.format(key="'42:split:' || speaker") + """, speaker) AS pos,
             count(*) OVER () AS n FROM (SELECT DISTINCT speaker FROM c))
SELECT c.clip_id, c.speaker,
  CASE WHEN pos <= floor(n * 70 / 100) THEN 'train'
       WHEN pos <= floor(n * 70 / 100) + floor(n * 15 / 100) THEN 'valid' ELSE 'test' END AS split
FROM c JOIN g USING (speaker)
"""

# The 10,000 clips with the smallest keyed draws.
SAMPLE_CLIPS_SQL = "WITH " + _MANIFEST_CTE + """,
u AS (SELECT clip_id, task, """ + _KEYED_U.format(key="'42:sample:' || clip_id::VARCHAR") + """ AS u FROM m)
SELECT clip_id, task, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY u, clip_id) AS rank FROM u) WHERE rank <= 10000
"""
