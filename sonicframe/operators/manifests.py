"""Task manifests: cleaning, path fields, profiles, checks, vocabularies and label encodings.

A task manifest has one row per clip: (clip_id, task, file_name, label, split, fold, speaker,
sample_rate, channels, duration_s). Multi-label tasks store their class codes comma-joined in
``label``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.functions.columns import base_name, clean_path, clean_split, stem, strip_ws
from sonicframe.operators.util import join_keys, union_all

MANIFEST_COLUMNS = ["clip_id", "task", "file_name", "label", "split", "fold", "speaker",
                    "sample_rate", "channels", "duration_s"]

# Fold counts of the tasks evaluated by leave-one-fold-out.
FOLD_TASKS = {"us8k": 10, "esc50": 5}
# The multi-label task, whose labels are comma-joined class codes.
MULTI_LABEL_TASK = "as20k"
# Tasks with one label per clip.
SINGLE_LABEL_TASKS = ("us8k", "esc50", "gtzan", "cremad")
# Tasks whose clips carry no class label.
UNLABELLED_TASKS = ("rated", "audiocaps")


def task_manifest(raw: DataFrame) -> DataFrame:
    """Normalise a raw clip list: one row per clip_id, clean paths, one split spelling.

    Rows equal in clip_id are exact copies, so whole-row ``distinct`` collapses them. Unlike a
    key-only de-duplication (which turns every other column into a ``first`` aggregate), it
    keeps the raw columns as grouping keys: filters a caller puts on task, split or label are
    pushed below the shuffle to the scan, and the map-side hash aggregate drops copies early.
    """
    cols = ["clip_id", "task", "file_name", "label", "split", "fold", "speaker", "sample_rate", "channels",
            "duration_s"]
    return (raw.select(*cols).distinct()
            .select("clip_id", "task", clean_path("file_name").alias("file_name"),
                    strip_ws("label").alias("label"), clean_split("split").alias("split"),
                    "fold", "speaker", "sample_rate", "channels", "duration_s"))


def label_codes(col="label") -> F.Column:
    """Labels of a row: split at ',' and trimmed, repeats removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_distinct(F.transform(F.split(c, ","), lambda x: strip_ws(x)))


def row_labels(task_col: str = "task", label_col: str = "label") -> F.Column:
    """The label list of a row: split codes for the multi-label task, the label otherwise."""
    return F.when(F.col(task_col) == MULTI_LABEL_TASK, label_codes(label_col)) \
        .otherwise(F.array(F.col(label_col)))


def path_fields(df: DataFrame) -> DataFrame:
    """Label folder, split folder, fold, stem and source id derived from each clip path."""
    p = clean_path("file_name")
    seg = F.split(p, "/")
    n = F.size(seg)
    second_last = F.when(n >= 2, F.element_at(seg, -2))
    fold_txt = F.regexp_extract(second_last, r"^fold(\d+)$", 1)
    base = base_name(p)
    yt = F.regexp_extract(base, r"^Y(.{11})_", 1)
    return df.select(
        "clip_id",
        F.element_at(seg, 1).alias("top"),
        F.when(n >= 2, F.element_at(seg, 2)).alias("second"),
        base.alias("base"),
        stem(p).alias("stem"),
        F.when(fold_txt != "", fold_txt.cast("int")).alias("fold_from_path"),
        F.when(yt != "", yt).alias("ytid_from_path"))


def manifest_profile(m: DataFrame) -> DataFrame:
    """Counts and shares per (task, dimension, value) for split, fold and label, plus class and
    fold counts per task."""
    totals = m.groupBy("task").agg(F.count(F.lit(1)).alias("_task_n"))
    split = m.select("task", F.lit("split").alias("dimension"), F.col("split").alias("value"))
    fold = m.select("task", F.lit("fold").alias("dimension"), F.col("fold").cast("string").alias("value"))
    labels = m.select("task", F.lit("label").alias("dimension"),
                      F.explode_outer(F.when(F.col("label").isNotNull(), row_labels())).alias("value"))
    groups = (union_all([split, fold, labels])
              .groupBy("task", "dimension", "value").agg(F.count(F.lit(1)).alias("n")))
    shares = (groups.join(F.broadcast(totals), "task")
              .select("task", "dimension", "value", F.col("n").cast("bigint").alias("n"),
                      (F.col("n") / F.col("_task_n")).alias("share")))
    counts = (m.select("task", F.explode_outer(F.when(F.col("label").isNotNull(), row_labels())).alias("lab"), "fold")
              .groupBy("task").agg(F.count_distinct("lab").alias("n_classes"),
                                   F.count_distinct("fold").alias("n_folds")))
    per_task = counts.select("task", F.explode(F.array(
        F.struct(F.lit("n_classes").alias("dimension"), F.col("n_classes").cast("bigint").alias("n")),
        F.struct(F.lit("n_folds").alias("dimension"), F.col("n_folds").cast("bigint").alias("n")))).alias("r"))
    per_task = per_task.select("task", "r.dimension", F.lit(None).cast("string").alias("value"), "r.n",
                               F.lit(None).cast("double").alias("share"))
    return shares.unionByName(per_task)


def validate_manifest(m: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per (task, check) with expected and actual counts and a pass flag."""
    labels = (m.filter(F.col("label").isNotNull())
              .select("task", F.explode(row_labels()).alias("lab")))
    n_labels = labels.groupBy("task").agg(F.count_distinct("lab").alias("n_labels"))
    n_vocab = vocab.groupBy("task").agg(F.count(F.lit(1)).alias("n_vocab"))
    fold_limit = F.create_map(*[x for t, k in FOLD_TASKS.items() for x in (F.lit(t), F.lit(k))])
    base = m.groupBy("task").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("fold").isNull() | (F.col("fold") < 1)
                     | (F.col("fold") > fold_limit[F.col("task")]), 1).otherwise(0)).alias("bad_folds"),
        *[F.sum(F.when(F.col("split") == s, 1).otherwise(0)).alias(f"split_{s}") for s in ("train", "valid", "test")])
    t = base.join(n_labels, "task", "left").join(F.broadcast(n_vocab), "task", "left")
    unlabelled = F.col("task").isin(*UNLABELLED_TASKS)
    actual_classes = F.coalesce(F.col("n_labels"), F.lit(0))
    expected_classes = F.when(unlabelled, F.lit(0)).otherwise(F.coalesce(F.col("n_vocab"), F.lit(0)))

    def chk(name, expected, actual, ok, applies=F.lit(True)):
        return F.when(applies, F.struct(F.lit(name).alias("check"), expected.cast("bigint").alias("expected"),
                                        actual.cast("bigint").alias("actual"), ok.alias("ok")))

    no_folds = ~F.col("task").isin(*FOLD_TASKS.keys()) & (F.col("task") != "cremad")
    checks = [
        chk("rows", F.lit(None), F.col("rows"), F.col("rows") > 0),
        chk("classes", expected_classes, actual_classes,
            F.when(unlabelled, actual_classes == 0)
            .otherwise((actual_classes <= expected_classes) & (actual_classes > 0))),
        chk("fold_domain", F.lit(0), F.col("bad_folds"), F.col("bad_folds") == 0,
            F.col("task").isin(*FOLD_TASKS.keys())),
    ] + [chk(f"empty_split_{s}", F.lit(None), F.col(f"split_{s}"), F.col(f"split_{s}") > 0, no_folds)
         for s in ("train", "valid", "test")]
    out = t.select("task", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("c"))
    return out.select("task", "c.check", "c.expected", "c.actual", "c.ok")


def fold_assignments(m: DataFrame, folds: dict[str, int] | None = None) -> DataFrame:
    """Every leave-one-fold-out assignment: for holdout k, fold k is 'test' and the rest 'train'."""
    folds = folds or FOLD_TASKS
    n_folds = F.create_map(*[x for t, k in folds.items() for x in (F.lit(t), F.lit(k))])
    rows = m.filter(F.col("task").isin(*folds.keys()) & F.col("fold").isNotNull())
    return rows.select("task", F.explode(F.sequence(F.lit(1), n_folds[F.col("task")])).alias("holdout"),
                       "clip_id", "fold").withColumn(
        "split", F.when(F.col("fold") == F.col("holdout"), F.lit("test")).otherwise(F.lit("train")))


def union_splits(parts: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Stack per-split tables by column name, tag each with its split, keep duplicates."""
    tagged = [df.withColumn("split", F.lit(name)) for name, df in parts.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(*columns)


def unpivot_captions(wide: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per non-null caption cell of a wide table; caption_no comes from the column."""
    long = wide.unpivot([key], columns, "column", "caption")
    return (long.filter(F.col("caption").isNotNull())
            .select(key, F.regexp_extract("column", r"(\d+)$", 1).cast("int").alias("caption_no"), "caption"))


def label_vocabulary(m: DataFrame) -> DataFrame:
    """Number each task's distinct labels from 0 in code-point order; give each clip its index."""
    from pyspark.sql import Window
    rows = m.filter(F.col("task").isin(*SINGLE_LABEL_TASKS) & F.col("label").isNotNull())
    vocab = rows.select("task", "label").distinct()
    vocab = (vocab.withColumn("label_index", (F.row_number().over(Window.partitionBy("task").orderBy("label")) - 1).cast("int"))
             .withColumn("n_labels", F.count(F.lit(1)).over(Window.partitionBy("task")).cast("int")))
    return rows.select("clip_id", "task", "label").join(vocab, ["task", "label"], "inner") \
        .select("clip_id", "task", "label", "label_index", "n_labels")


def fold_task_flags(m: DataFrame) -> DataFrame:
    """Per task: whether any clip carries a fold number."""
    return m.groupBy("task").agg(F.max(F.col("fold").isNotNull()).alias("has_folds"))


def multi_hot(m: DataFrame) -> DataFrame:
    """0/1 target vector over each task's training vocabulary, and labels unseen in training."""
    rows = m.filter(F.col("label").isNotNull())
    flags = rows.groupBy("task").agg(F.max(F.col("label").contains(",")).alias("multi_label"),
                                     F.max(F.col("fold").isNotNull()).alias("has_folds"))
    rows = rows.join(F.broadcast(flags), "task").withColumn(
        "labs", F.when(F.col("multi_label"), label_codes()).otherwise(F.array(F.col("label"))))
    train = rows.filter(F.col("has_folds") | (F.col("split") == "train"))
    vocab = (train.select("task", F.explode("labs").alias("v")).distinct()
             .groupBy("task").agg(F.array_sort(F.collect_list("v")).alias("vocab")))
    j = rows.join(F.broadcast(vocab), "task", "left").withColumn(
        "vocab", F.coalesce(F.col("vocab"), F.array().cast("array<string>")))
    return j.select(
        "clip_id", "task", "multi_label",
        F.transform("vocab", lambda v: F.when(F.array_contains("labs", v), 1).otherwise(0)).alias("target"),
        F.array_sort(F.array_except("labs", "vocab")).alias("unseen"))


def class_lookup(m: DataFrame, vocab: DataFrame, strict: bool = False) -> DataFrame:
    """One row per (clip, class code) of the multi-label task with its class id and name."""
    rows = m.filter((F.col("task") == MULTI_LABEL_TASK) & F.col("label").isNotNull())
    codes = rows.select("clip_id", F.posexplode(F.split("label", ",")).alias("pos", "code"))
    codes = codes.select("clip_id", (F.col("pos") + 1).cast("int").alias("code_pos"),
                         strip_ws("code").alias("mid"))
    v = (vocab.filter(F.col("task") == MULTI_LABEL_TASK)
         .select(F.lower("mid").alias("_mid_key"), "class_id", "display_name"))
    out = codes.join(F.broadcast(v), F.lower(codes["mid"]) == v["_mid_key"], "left").drop("_mid_key")
    if strict:
        out = out.withColumn("class_id", F.when(F.col("class_id").isNull(), F.raise_error(
            F.concat(F.lit("unknown class code: "), F.col("mid")))).otherwise(F.col("class_id")).cast("int"))
    return out.select("clip_id", "code_pos", "mid", "class_id", "display_name")


def class_prompts(vocab: DataFrame, template: str = "the sound of {}") -> DataFrame:
    """One zero-shot text prompt per class: its own prompt, else the template around its name."""
    before, _, after = template.partition("{}")
    name = F.replace(F.col("display_name"), F.lit("_"), F.lit(" "))
    return vocab.select("class_id", "task",
                        F.coalesce(F.col("prompt"), F.concat(F.lit(before), name, F.lit(after))).alias("prompt_text"))


def sample_weights(m: DataFrame) -> DataFrame:
    """Sampling weight of each multi-label training clip from inverse class frequencies.

    class weight = 1000 / (count + 0.01); clip weight = (sum of its class weights)^(1/1.5).
    Class counts have one row per code found in the data, which nothing bounds, so the join
    carries no broadcast hint: adaptive execution broadcasts the counts when their measured
    size is small and otherwise keeps a shuffle join, splitting a code that holds many rows.
    """
    rows = (m.filter((F.col("task") == MULTI_LABEL_TASK) & (F.col("split") == "train")
                     & F.col("label").isNotNull())
            .select("clip_id", "file_name", F.explode(label_codes()).alias("code")))
    counts = rows.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    weighted = rows.join(counts, "code").withColumn("cw", F.lit(1000.0) / (F.col("n") + F.lit(0.01)))
    return weighted.groupBy("clip_id", "file_name").agg(
        F.pow(F.sum("cw"), F.lit(1.0 / 1.5)).alias("weight"))


def rated_media(rated: DataFrame, m: DataFrame) -> DataFrame:
    """Pair each rated row with the manifest clip at 'rated/<split>/<name>' (left join)."""
    split = F.when(F.col("split") == "validation", F.lit("valid")).otherwise(F.col("split"))
    name = F.regexp_replace(F.col("wav_file_name"), r"^/+", "")
    blank = F.col("wav_file_name").isNull() | (strip_ws("wav_file_name") == "")
    r = rated.select("pair_id", "wav_file_name",
                     F.when(~blank, F.concat(F.lit("rated/"), split, F.lit("/"), name)).alias("path"))
    files = m.filter(F.col("task") == "rated").select(F.col("file_name").alias("path"), "clip_id")
    return r.join(files, "path", "left").select("pair_id", "wav_file_name", "path", "clip_id")


def rated_availability(rated: DataFrame, raw_manifest: DataFrame) -> DataFrame:
    """Per rated split value: rows, rows whose clip exists in the manifest, rows missing."""
    names = (raw_manifest.filter(F.col("task") == "rated")
             .select(strip_ws(base_name("file_name")).alias("_name")).distinct()
             .withColumn("_found", F.lit(1)))
    r = rated.select("split", F.regexp_replace("wav_file_name", r"^/+", "").alias("_name"))
    j = r.join(names, "_name", "left")
    return j.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("_found").cast("bigint").alias("n_available")).withColumn(
        "n_missing", F.col("n_rows") - F.col("n_available"))


def link_captions(captions: DataFrame, m: DataFrame) -> DataFrame:
    """Join captions to clips by the source id inside the clip's file name.

    When a source id has several files, the greatest path by code point wins.
    """
    files = (m.filter(F.col("task") == "audiocaps")
             .withColumn("_sid", F.regexp_extract(base_name("file_name"), r"^Y(.{11})_", 1))
             .filter(F.col("_sid") != "")
             .groupBy("_sid").agg(F.max("file_name").alias("file_name"),
                                  F.max_by("clip_id", "file_name").alias("clip_id")))
    caps = captions.dropDuplicates(["caption_id"]).select("caption_id", "ytid", "caption")
    return (caps.join(files, caps["ytid"] == files["_sid"], "inner")
            .select("caption_id", "ytid", "clip_id", "file_name", "caption"))


def group_captions(captions: DataFrame) -> DataFrame:
    """Each clip's captions as one list ordered by caption number, then caption id."""
    caps = captions.dropDuplicates(["caption_id"])
    g = caps.groupBy("ytid").agg(
        F.array_sort(F.collect_list(F.struct("caption_no", "caption_id", "caption"))).alias("_c"),
        F.count_distinct("split").alias("_n_split"), F.max("split").alias("_split"))
    return g.select("ytid", F.transform("_c", lambda s: s["caption"]).alias("captions"),
                    F.size("_c").cast("int").alias("n_captions"),
                    F.when(F.col("_n_split") == 1, F.col("_split")).alias("split"))
