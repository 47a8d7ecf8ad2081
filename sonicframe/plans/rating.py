"""Jobs over human ratings and model predictions of clip-caption fit.

A pair is identified by its clip name (leading '/' removed) and its caption text exactly as
written. Predictions are matched to ratings by an inner join on that identity, so unmatched
rows vanish and repeated rows on either side multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.functions.columns import clean_split, is_valid_number, pair_key, rating_band, strip_slash
from sonicframe.operators.agreement import agreement_from_cells, agreement_report
from sonicframe.session import checkpointer, scratch_path, ship_package
from sonicframe.sources.tables import read_table

DEFAULT_RUN = "r-4c1e9a07"


def _checkpointed(spark: SparkSession):
    return checkpointer(spark)


def prediction_cells(spark: SparkSession, base_dir: str, run: str | None = None,
                     by_split: bool = False, short_keys: bool = True) -> DataFrame:
    """Weighted (run_id, x = pred_score, y = average_score, w) cells of matched valid pairs,
    with the cleaned rated split after run_id when ``by_split``.

    Each side is reduced to (pair identity, score, count) before the join, so a pair repeated
    thousands of times on both sides costs one joined row, not the product of its repeats. With
    ``short_keys`` a digest stands for the clip name and the text, which would be most of what is
    shuffled. The cells are the same without, but come in another order.
    """
    split = [clean_split("split").alias("split")] if by_split else []
    split_key = ["split"] if by_split else []
    pred = read_table(spark, base_dir, "pair_predictions").select(
        "run_id", strip_slash("wav_file_name").alias("k_wav"), F.col("text").alias("k_text"),
        F.col("pred_score").alias("x"))
    if run is not None:
        pred = pred.filter(F.col("run_id") == run)
    pair = [pair_key("k_wav", "k_text").alias("pair")] if short_keys else [F.col("k_wav"), F.col("k_text")]
    named = F.col("k_wav").isNotNull() & F.col("k_text").isNotNull()
    pred = (pred.filter(is_valid_number("x") & named)
            .groupBy("run_id", *pair, "x").agg(F.count(F.lit(1)).alias("w1")))
    truth = (read_table(spark, base_dir, "rated_pairs")
             .select(strip_slash("wav_file_name").alias("k_wav"), F.col("text").alias("k_text"),
                     F.col("average_score").alias("y"), *split)
             .filter(is_valid_number("y") & named)
             .groupBy(*pair, *split_key, "y").agg(F.count(F.lit(1)).alias("w2")))
    joined = pred.join(truth, ["pair"] if short_keys else ["k_wav", "k_text"], "inner")
    return joined.groupBy("run_id", *split_key, "x", "y").agg(F.sum(F.col("w1") * F.col("w2")).alias("w"))


def rating_agreement_report(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                            out_dir: str | None = None) -> DataFrame:
    """SRCC, LCC, KTAU, MSE and N of one run's predictions against all human ratings.

    Returns five rows (metric, value) in that order, also written to the new folder ``out_dir``;
    fewer than two valid pairs is an error.
    """
    ship_package(spark)
    cells = prediction_cells(spark, base_dir, run).drop("run_id")
    report = agreement_report(cells, materialize=_checkpointed(spark)).coalesce(1)
    out_dir = out_dir or scratch_path(spark, "rating-report")
    report.write.parquet(out_dir)
    return spark.read.schema(report.schema).parquet(out_dir)


def rating_agreement_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The agreement metrics of every run, one row per run_id found in the predictions.

    Ranks, means and pair counts stay inside each run. A run with fewer than two valid pairs
    gets null metrics and its pair count (0 when nothing matched).
    """
    ship_package(spark)
    cells = prediction_cells(spark, base_dir)
    metrics = agreement_from_cells(cells, ["run_id"], materialize=_checkpointed(spark))
    runs = read_table(spark, base_dir, "pair_predictions").select("run_id").distinct()
    return (runs.join(metrics, "run_id", "left")
            .select("run_id", "srcc", "lcc", "ktau", "mse",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def rating_agreement_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The agreement metrics of every run within each rated split.

    Models are selected on validation rows, so a run's validation agreement is read next to its
    train and test agreement. Splits are cleaned to train, valid and test; a missing or unknown
    split is its own group (split null). Ranks, means and pair counts stay inside each
    (run, split); a group with fewer than two valid pairs gets null metrics.
    """
    ship_package(spark)
    cells = prediction_cells(spark, base_dir, by_split=True)
    return agreement_from_cells(cells, ["run_id", "split"], materialize=_checkpointed(spark)).select(
        "run_id", "split", "srcc", "lcc", "ktau", "mse", "n")


def rating_error_by_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction error of every run per human-rating bucket.

    Rows (run_id, bucket, n, mse, mean_error) over the matched valid pairs: the bucket is the
    right-closed bucket of the human score ('0-1' holds (-1, 1], then (1, 2] ... (9, 10]; scores
    outside form a null bucket), mean_error is the mean of prediction minus rating, so a run
    that compresses the scale shows positive errors in low buckets and negative ones in high.
    Works on the weighted cells, so repeated pairs cost one row each.
    """
    from sonicframe.functions.columns import rating_bucket_index, rating_bucket_label
    # The last digit of the mean errors depends on the order in which the cells are added up.
    cells = prediction_cells(spark, base_dir, short_keys=False).withColumn("_b", rating_bucket_index("y"))
    e = F.col("x") - F.col("y")
    out = cells.groupBy("run_id", "_b").agg(
        F.sum("w").cast("bigint").alias("n"),
        (F.sum(F.col("w") * e * e) / F.sum("w")).alias("mse"),
        (F.sum(F.col("w") * e) / F.sum("w")).alias("mean_error"))
    return out.select("run_id", rating_bucket_label("_b").alias("bucket"), "n", "mse", "mean_error")


def rating_band_confusion(spark: SparkSession, base_dir: str, edges=(-1.0, 3.0, 7.0, 10.0)) -> DataFrame:
    """How often every run puts a pair into the same quality band as the human raters.

    Rows (run_id, human_band, pred_band, n) over the matched valid pairs. Bands are the right-closed
    intervals between ``edges``, counted from 0; scores outside all of them have a null band.
    """
    cells = prediction_cells(spark, base_dir)
    return (cells.groupBy("run_id", rating_band("y", edges).alias("human_band"), rating_band("x", edges).alias("pred_band"))
            .agg(F.sum("w").cast("bigint").alias("n")))


# Naive reference definition of the band counts.
RATING_BAND_CONFUSION_SQL = """
WITH m AS (
  SELECT run_id, pred_score AS x, average_score AS y
  FROM pair_predictions p JOIN rated_pairs t
    ON ltrim(p.wav_file_name, '/') = ltrim(t.wav_file_name, '/') AND p.text = t.text
  WHERE pred_score IS NOT NULL AND NOT isnan(pred_score) AND average_score IS NOT NULL AND NOT isnan(average_score))
SELECT run_id,
       CASE WHEN y > -1 AND y <= 3 THEN 0 WHEN y > 3 AND y <= 7 THEN 1 WHEN y > 7 AND y <= 10 THEN 2 END AS human_band,
       CASE WHEN x > -1 AND x <= 3 THEN 0 WHEN x > 3 AND x <= 7 THEN 1 WHEN x > 7 AND x <= 10 THEN 2 END AS pred_band,
       count(*) AS n
FROM m GROUP BY ALL
"""


# Naive reference definition of the per-bucket prediction error of every run.
RATING_ERROR_BY_BUCKET_SQL = """
WITH p AS (
  SELECT run_id, regexp_replace(wav_file_name, '^/+', '') AS k, text, pred_score AS x FROM pair_predictions),
t AS (
  SELECT regexp_replace(wav_file_name, '^/+', '') AS k, text, average_score AS y FROM rated_pairs),
m AS (
  SELECT run_id, x, y,
         CASE WHEN y > -1 AND y <= 10 AND NOT isinf(y) THEN greatest(CAST(ceil(y) AS INTEGER) - 1, 0) END AS b
  FROM p JOIN t ON p.k = t.k AND p.text = t.text
  WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y))
SELECT run_id, CASE WHEN b IS NOT NULL THEN CAST(b AS VARCHAR) || '-' || CAST(b + 1 AS VARCHAR) END AS bucket,
       CAST(count(*) AS BIGINT) AS n, avg((x - y) * (x - y)) AS mse, avg(x - y) AS mean_error
FROM m GROUP BY run_id, b
"""


_MATCHED_SQL = """
WITH p AS (
  SELECT run_id, regexp_replace(wav_file_name, '^/+', '') AS k, text, pred_score AS x
  FROM pair_predictions {run_filter}),
t AS (
  SELECT regexp_replace(wav_file_name, '^/+', '') AS k, text, average_score AS y FROM rated_pairs),
m AS (
  SELECT run_id, x, y FROM p JOIN t ON p.k = t.k AND p.text = t.text
  WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)),
i AS (SELECT row_number() OVER () AS id, run_id, x, y FROM m),
ranks AS (
  SELECT run_id, x, y,
         rank() OVER (PARTITION BY run_id ORDER BY x) + (count(*) OVER (PARTITION BY run_id, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY run_id ORDER BY y) + (count(*) OVER (PARTITION BY run_id, y) - 1) / 2.0 AS ry
  FROM m),
corr AS (
  SELECT run_id, count(*) AS n,
    CASE WHEN stddev_pop(rx) = 0 OR stddev_pop(ry) = 0 THEN 0.0
         ELSE covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS srcc,
    CASE WHEN stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN 0.0
         ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS lcc,
    avg((x - y) * (x - y)) AS mse
  FROM ranks GROUP BY run_id),
cd AS (
  SELECT a.run_id, sum(sign(a.x - b.x) * sign(a.y - b.y)) AS cd
  FROM i a JOIN i b ON a.run_id = b.run_id AND a.id < b.id GROUP BY a.run_id),
tx AS (SELECT run_id, sum(c * (c - 1) / 2) AS t FROM (SELECT run_id, count(*) AS c FROM m GROUP BY run_id, x) GROUP BY run_id),
ty AS (SELECT run_id, sum(c * (c - 1) / 2) AS t FROM (SELECT run_id, count(*) AS c FROM m GROUP BY run_id, y) GROUP BY run_id),
metrics AS (
  SELECT corr.run_id, n, srcc, lcc, mse,
    CASE WHEN (n * (n - 1) / 2.0 - tx.t) = 0 OR (n * (n - 1) / 2.0 - ty.t) = 0 THEN 0.0
         ELSE coalesce(cd.cd, 0) / sqrt((n * (n - 1) / 2.0 - tx.t) * (n * (n - 1) / 2.0 - ty.t)) END AS ktau
  FROM corr JOIN tx USING (run_id) JOIN ty USING (run_id) LEFT JOIN cd USING (run_id))
"""

# Naive reference definitions of the agreement metrics (all-pairs Kendall) for one run.
RATING_AGREEMENT_REPORT_SQL = _MATCHED_SQL.format(run_filter=f"WHERE run_id = '{DEFAULT_RUN}'") + """
SELECT 'SRCC' AS metric, srcc AS value FROM metrics
UNION ALL SELECT 'LCC', lcc FROM metrics
UNION ALL SELECT 'KTAU', ktau FROM metrics
UNION ALL SELECT 'MSE', mse FROM metrics
UNION ALL SELECT 'N', CAST(n AS DOUBLE) FROM metrics
"""

# Naive reference definitions of the agreement metrics for every run.
RATING_AGREEMENT_BY_RUN_SQL = _MATCHED_SQL.format(run_filter="") + """
SELECT r.run_id,
  CASE WHEN n >= 2 THEN srcc END AS srcc, CASE WHEN n >= 2 THEN lcc END AS lcc,
  CASE WHEN n >= 2 THEN ktau END AS ktau, CASE WHEN n >= 2 THEN mse END AS mse,
  CAST(coalesce(n, 0) AS BIGINT) AS n
FROM (SELECT DISTINCT run_id FROM pair_predictions) r LEFT JOIN metrics USING (run_id)
"""


# Naive reference definitions of the agreement metrics for every run within each cleaned split.
RATING_AGREEMENT_BY_SPLIT_SQL = """
WITH p AS (
  SELECT run_id, regexp_replace(wav_file_name, '^/+', '') AS k, text, pred_score AS x
  FROM pair_predictions),
t AS (
  SELECT regexp_replace(wav_file_name, '^/+', '') AS k, text, average_score AS y,
         CASE WHEN split IN ('train', 'test') THEN split
              WHEN lower(trim(split)) IN ('valid', 'validation', 'val') THEN 'valid' END AS split
  FROM rated_pairs),
m AS (
  SELECT run_id, split, x, y FROM p JOIN t ON p.k = t.k AND p.text = t.text
  WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)),
i AS (SELECT row_number() OVER () AS id, run_id, split, x, y FROM m),
ranks AS (
  SELECT run_id, split, x, y,
         rank() OVER (PARTITION BY run_id, split ORDER BY x)
           + (count(*) OVER (PARTITION BY run_id, split, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY run_id, split ORDER BY y)
           + (count(*) OVER (PARTITION BY run_id, split, y) - 1) / 2.0 AS ry
  FROM m),
corr AS (
  SELECT run_id, split, count(*) AS n,
    CASE WHEN stddev_pop(rx) = 0 OR stddev_pop(ry) = 0 THEN 0.0
         ELSE covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS srcc,
    CASE WHEN stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN 0.0
         ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS lcc,
    avg((x - y) * (x - y)) AS mse
  FROM ranks GROUP BY run_id, split),
cd AS (
  SELECT a.run_id, a.split, sum(sign(a.x - b.x) * sign(a.y - b.y)) AS cd
  FROM i a JOIN i b ON a.run_id = b.run_id AND a.split IS NOT DISTINCT FROM b.split AND a.id < b.id
  GROUP BY a.run_id, a.split),
tx AS (SELECT run_id, split, sum(c * (c - 1) / 2) AS t
       FROM (SELECT run_id, split, count(*) AS c FROM m GROUP BY run_id, split, x) GROUP BY run_id, split),
ty AS (SELECT run_id, split, sum(c * (c - 1) / 2) AS t
       FROM (SELECT run_id, split, count(*) AS c FROM m GROUP BY run_id, split, y) GROUP BY run_id, split)
SELECT corr.run_id, corr.split,
  CASE WHEN n >= 2 THEN srcc END AS srcc, CASE WHEN n >= 2 THEN lcc END AS lcc,
  CASE WHEN n >= 2 THEN
    CASE WHEN (n * (n - 1) / 2.0 - tx.t) = 0 OR (n * (n - 1) / 2.0 - ty.t) = 0 THEN 0.0
         ELSE coalesce(cd.cd, 0) / sqrt((n * (n - 1) / 2.0 - tx.t) * (n * (n - 1) / 2.0 - ty.t)) END
  END AS ktau,
  CASE WHEN n >= 2 THEN mse END AS mse, CAST(n AS BIGINT) AS n
FROM corr
JOIN tx ON corr.run_id = tx.run_id AND corr.split IS NOT DISTINCT FROM tx.split
JOIN ty ON corr.run_id = ty.run_id AND corr.split IS NOT DISTINCT FROM ty.split
LEFT JOIN cd ON corr.run_id = cd.run_id AND corr.split IS NOT DISTINCT FROM cd.split
"""


# ---------------------------------------------------------------------------------------------
# Ranks, training rows and per-batch losses
# ---------------------------------------------------------------------------------------------

def rating_average_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average rank of every valid human rating within its split (null split is a group)."""
    from sonicframe.operators.ranking import average_rank
    rated = (read_table(spark, base_dir, "rated_pairs")
             .select("pair_id", "split", "average_score")
             .filter(is_valid_number("average_score")))
    ranked = average_rank(rated, "average_score", ["split"])
    return ranked.select("pair_id", "split", "average_score", "rank_avg",
                         F.col("n_tied").cast("bigint").alias("n_tied"))


def training_rows(rated: DataFrame, beta: float = 0.99) -> DataFrame:
    """Training rows with scaled score, right-closed bucket, bucket size and class weight.

    The bucket table has ten keys, so its counts are aggregated once and broadcast back.
    """
    from sonicframe.functions.columns import (class_balanced_weight, rating_bucket_index,
                                              rating_bucket_label, scale_score)
    train = (rated.filter(F.col("split") == "train")
             .withColumn("scaled_score", F.when(is_valid_number("average_score"),
                                                scale_score("average_score")))
             .withColumn("_bucket_idx", rating_bucket_index("average_score")))
    counts = (train.filter(F.col("_bucket_idx").isNotNull())
              .groupBy("_bucket_idx").agg(F.count(F.lit(1)).alias("bucket_count")))
    return (train.join(F.broadcast(counts), "_bucket_idx", "left")
            .withColumn("bucket", rating_bucket_label("_bucket_idx"))
            .withColumn("cb_weight", F.when(F.col("bucket_count").isNotNull(),
                                            class_balanced_weight("bucket_count", beta)))
            .drop("_bucket_idx"))


def rating_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows prepared for the rating model (split 'train' exactly, repeats kept)."""
    rows = training_rows(read_table(spark, base_dir, "rated_pairs"))
    return rows.select("pair_id", "wav_file_name", "average_score", "scaled_score", "bucket",
                       F.col("bucket_count").cast("bigint").alias("bucket_count"), "cb_weight")


def batch_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched valid prediction rows on training pairs with a bucket, with scaled error and weight.

    Columns: run_id, batch_id, e = scaled prediction minus scaled rating, and ``w``, the
    class-balanced weight normalised to sum to 1 within (run_id, batch_id).
    """
    from sonicframe.functions.columns import scale_score
    from sonicframe.operators.losses import normalized_weight
    pred = (read_table(spark, base_dir, "pair_predictions")
            .select("run_id", "batch_id", strip_slash("wav_file_name").alias("k_wav"),
                    F.col("text").alias("k_text"), "pred_score")
            .filter(is_valid_number("pred_score")))
    truth = (training_rows(read_table(spark, base_dir, "rated_pairs"))
             .filter(F.col("bucket").isNotNull())
             .select(strip_slash("wav_file_name").alias("k_wav"), F.col("text").alias("k_text"),
                     "average_score", "cb_weight"))
    rows = (pred.join(truth, ["k_wav", "k_text"], "inner")
            .select("run_id", "batch_id",
                    (scale_score("pred_score") - scale_score("average_score")).alias("e"),
                    "cb_weight"))
    return normalized_weight(rows, "cb_weight", ["run_id", "batch_id"], "w")


def clipped_mse_by_batch(spark: SparkSession, base_dir: str, tau: float = 0.25) -> DataFrame:
    """Clipped MSE per (run_id, batch_id): plain, class-weighted and the cancelled-weight form."""
    from sonicframe.operators.losses import clipped_mse
    out = clipped_mse(batch_errors(spark, base_dir), "e", "w", ["run_id", "batch_id"], tau)
    return out.select("run_id", "batch_id", F.col("b").cast("bigint").alias("b"),
                      "unweighted", "weighted", "compat")


def pairwise_margin_loss_by_batch(spark: SparkSession, base_dir: str, margin: float = 0.1) -> DataFrame:
    """Pairwise margin ranking loss of prediction errors per (run_id, batch_id)."""
    from sonicframe.operators.losses import pairwise_margin_loss
    out = pairwise_margin_loss(batch_errors(spark, base_dir), "e", "w", ["run_id", "batch_id"], margin)
    return out.select("run_id", "batch_id", F.col("b").cast("bigint").alias("b"),
                      "unweighted", "weighted")


def combined_rating_loss(spark: SparkSession, base_dir: str, mse_weight: float = 1.0,
                         margin_weight: float = 0.5, tau: float = 0.25, margin: float = 0.1) -> DataFrame:
    """The training objective per run: weighted clipped MSE plus 0.5 x weighted margin loss,
    per batch, averaged over the run's batches."""
    from sonicframe.operators.losses import clipped_mse, pairwise_margin_loss
    rows = batch_errors(spark, base_dir)
    keys = ["run_id", "batch_id"]
    mse = clipped_mse(rows, "e", "w", keys, tau).select(*keys, "b", F.col("weighted").alias("l_mse"))
    mrg = pairwise_margin_loss(rows, "e", "w", keys, margin).select(*keys, F.col("weighted").alias("l_margin"))
    per_batch = mse.join(mrg, keys, "inner").withColumn(
        "batch_loss", F.lit(mse_weight) * F.col("l_mse") + F.lit(margin_weight) * F.col("l_margin"))
    return per_batch.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_batches"),
        F.sum("b").cast("bigint").alias("n_rows"),
        F.avg("batch_loss").alias("loss"))


# ---------------------------------------------------------------------------------------------
# Publishing rating and prediction tables
# ---------------------------------------------------------------------------------------------

def ingest_rated_pairs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw rating list and publish a clean, deduplicated rated-pair table.

    Rows with a null, NaN or out-of-range (outside [0, 10]) score go to ``quarantine`` with a
    reason; exact repeated rows collapse; the clean table replaces any earlier output under
    ``out_dir``/clean and is returned as read back from there.
    """
    out_dir = out_dir or scratch_path(spark, "rated-pairs")
    raw = read_table(spark, base_dir, "rated_pairs").dropDuplicates(["pair_id"])
    s = F.col("average_score")
    reason = (F.when(s.isNull(), F.lit("null_score"))
              .when(F.isnan(s), F.lit("nan_score"))
              .when((s < 0) | (s > 10), F.lit("out_of_range")))
    tagged = raw.withColumn("reason", reason)
    tagged.filter(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/quarantine")
    clean = (tagged.filter(F.col("reason").isNull())
             .select("pair_id", strip_slash("wav_file_name").alias("wav_file_name"), "text",
                     "average_score", "n_raters",
                     F.when(F.col("split") == "validation", F.lit("valid")).otherwise(F.col("split")).alias("split"),
                     "rated_at"))
    clean.write.parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean").select(
        "pair_id", "wav_file_name", "text", "average_score", "n_raters", "split", "rated_at")


def export_run_predictions(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                           out_dir: str | None = None) -> DataFrame:
    """One run's predictions as a headered two-column CSV on the 0-10 scale, two decimals.

    The model's scaled output p = (s - 5) / 5 is mapped back with round(5 p + 5, 2), not
    clamped; null stays null and NaN stays NaN.
    """
    from sonicframe.functions.columns import scale_score, unscale_score
    out_dir = out_dir or scratch_path(spark, "predictions")
    rows = (read_table(spark, base_dir, "pair_predictions")
            .filter(F.col("run_id") == run)
            .select("wav_file_name", unscale_score(scale_score("pred_score")).alias("pred_score")))
    rows.write.option("header", True).csv(out_dir)
    return rows


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the rank, training-row and loss jobs, by naive definitions
# ---------------------------------------------------------------------------------------------

# Average ranks by window functions over whole groups.
RATING_AVERAGE_RANKS_SQL = """
SELECT pair_id, split, average_score,
  rank() OVER (PARTITION BY split ORDER BY average_score)
    + (count(*) OVER (PARTITION BY split, average_score) - 1) / 2.0 AS rank_avg,
  count(*) OVER (PARTITION BY split, average_score) AS n_tied
FROM rated_pairs WHERE average_score IS NOT NULL AND NOT isnan(average_score)
"""

_TRAINING_ROWS_CTE = """
t AS (
  SELECT pair_id, wav_file_name, text, average_score,
    CASE WHEN average_score IS NOT NULL AND NOT isnan(average_score) THEN (average_score - 5.0) / 5.0 END AS scaled_score,
    CASE WHEN average_score IS NOT NULL AND NOT isnan(average_score) AND average_score > -1 AND average_score <= 10
         THEN greatest(ceil(average_score) - 1, 0)::INTEGER END AS b
  FROM rated_pairs WHERE split = 'train'),
c AS (SELECT b, count(*) AS bucket_count FROM t WHERE b IS NOT NULL GROUP BY b),
tr AS (
  SELECT t.*, CASE WHEN t.b IS NOT NULL THEN t.b::VARCHAR || '-' || (t.b + 1)::VARCHAR END AS bucket,
    c.bucket_count, CASE WHEN c.bucket_count IS NOT NULL THEN 0.01 / (1 - pow(0.99, c.bucket_count)) END AS cb_weight
  FROM t LEFT JOIN c USING (b))
"""

# Training rows with right-closed buckets and class-balanced weights.
RATING_TRAINING_ROWS_SQL = "WITH " + _TRAINING_ROWS_CTE + """
SELECT pair_id, wav_file_name, average_score, scaled_score, bucket, bucket_count, cb_weight FROM tr
"""

_BATCH_ROWS_CTE = _TRAINING_ROWS_CTE + """,
rows AS (
  SELECT p.run_id, p.batch_id, (p.pred_score - 5.0) / 5.0 - (tr.average_score - 5.0) / 5.0 AS e, tr.cb_weight
  FROM pair_predictions p JOIN tr
    ON regexp_replace(p.wav_file_name, '^/+', '') = regexp_replace(tr.wav_file_name, '^/+', '') AND p.text = tr.text
  WHERE tr.bucket IS NOT NULL AND p.pred_score IS NOT NULL AND NOT isnan(p.pred_score)),
r AS (SELECT row_number() OVER () AS id, run_id, batch_id, e,
        cb_weight / sum(cb_weight) OVER (PARTITION BY run_id, batch_id) AS w,
        count(*) OVER (PARTITION BY run_id, batch_id) AS b FROM rows)
"""

# Clipped MSE per batch: plain mean, normalised-weight sum and the cancelled-weight form.
CLIPPED_MSE_BY_BATCH_SQL = "WITH " + _BATCH_ROWS_CTE + """
SELECT run_id, batch_id, count(*) AS b,
  avg(CASE WHEN abs(e) > 0.25 THEN e * e ELSE 0 END) AS unweighted,
  sum(w * CASE WHEN abs(e) > 0.25 THEN e * e ELSE 0 END) AS weighted,
  avg(CASE WHEN abs(e) > 0.25 THEN e * e ELSE 0 END) / count(*) AS compat
FROM r GROUP BY run_id, batch_id
"""

_MARGIN_CTE = _BATCH_ROWS_CTE + """,
pairs AS (
  SELECT a.run_id, a.batch_id, a.b,
    sum(greatest(abs(a.e - o.e) - 0.1, 0)) AS su, sum(sqrt(a.w * o.w) * greatest(abs(a.e - o.e) - 0.1, 0)) AS sw
  FROM r a JOIN r o ON a.run_id = o.run_id AND a.batch_id = o.batch_id AND a.id <> o.id
  GROUP BY a.run_id, a.batch_id, a.b),
margin AS (
  SELECT g.run_id, g.batch_id, g.b, coalesce(pairs.su, 0) / (2.0 * g.b * g.b) AS unweighted,
    coalesce(pairs.sw, 0) / (2.0 * g.b * g.b) AS weighted
  FROM (SELECT DISTINCT run_id, batch_id, b FROM r) g LEFT JOIN pairs USING (run_id, batch_id))
"""

# Pairwise margin loss per batch over all ordered pairs of distinct rows.
PAIRWISE_MARGIN_LOSS_BY_BATCH_SQL = "WITH " + _MARGIN_CTE + """
SELECT run_id, batch_id, b, unweighted, weighted FROM margin
"""

# Combined objective per run: weighted clipped MSE + 0.5 weighted margin loss, mean over batches.
COMBINED_RATING_LOSS_SQL = "WITH " + _MARGIN_CTE + """,
mse AS (SELECT run_id, batch_id, sum(w * CASE WHEN abs(e) > 0.25 THEN e * e ELSE 0 END) AS l FROM r
        GROUP BY run_id, batch_id)
SELECT run_id, count(*) AS n_batches, sum(margin.b) AS n_rows, avg(mse.l + 0.5 * margin.weighted) AS loss
FROM mse JOIN margin USING (run_id, batch_id) GROUP BY run_id
"""
