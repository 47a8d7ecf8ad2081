"""Feature jobs over the waveform and spectrogram tables.

Spectrogram rows are ``frames array<array<float>>`` (time first); waveform rows hold interleaved
``samples``. Everything here is a narrow per-clip transformation except the statistics, which
are partial aggregates merged with the pooled-variance formula.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.functions.columns import draw_key, keyed_uniform
from sonicframe.operators import features as fo
from sonicframe.operators import signal as sg
from sonicframe.operators import vectors as vo
from sonicframe.plans.corpus import manifest
from sonicframe.session import ship_package
from sonicframe.sources.tables import read_table

# Arrow batch size used for wide signal rows when the session still has Spark's default.
_DEFAULT_ARROW_BATCH = "10000"


def _wide_rows(spark: SparkSession) -> None:
    """Ship the package and keep Arrow batches of signal rows small (tens of clips)."""
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key, _DEFAULT_ARROW_BATCH) == _DEFAULT_ARROW_BATCH:
        spark.conf.set(key, str(sg.SIGNAL_BATCH_ROWS))


def spectrograms_with_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spectrogram rows of manifest clips with the clip's task (inner join on clip_id)."""
    tasks = manifest(spark, base_dir).select("clip_id", "task")
    return read_table(spark, base_dir, "spectrograms").select("clip_id", "frames").join(tasks, "clip_id")


def feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """(task, n_clips, n_cells, mean, std) per task and for task 'all', over finite cells."""
    tasks = manifest(spark, base_dir).select("clip_id", "task")
    spec = read_table(spark, base_dir, "spectrograms").select("clip_id", "frames")
    moments = fo.clip_moments(spec).select("clip_id", "n", "mean", "m2")
    per_task = fo.pooled_stats(moments.join(tasks, "clip_id"), ["task"])
    overall = fo.pooled_stats(moments.withColumn("task", F.lit("all")), ["task"])
    return per_task.unionByName(overall)


def feature_norm_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population std of all finite spectrogram cells, per task and overall."""
    return feature_stats(spark, base_dir).select("task", "n_clips", "n_cells", "mean", "std")


def normalize_features(spark: SparkSession, base_dir: str, k: float = 1.0) -> DataFrame:
    """Every cell standardised by the overall statistics: (x - mean) / (k std).

    The statistics are one row, collected once (two numbers) and folded into the expression.
    """
    spec = read_table(spark, base_dir, "spectrograms").select("clip_id", "frames")
    stats = fo.pooled_stats(fo.clip_moments(spec).withColumn("task", F.lit("all")), ["task"]).first()
    if stats is None:
        return spec
    return fo.standardize_cells(spec, stats["mean"], stats["std"], k).select("clip_id", "frames")


def to_decibels(spark: SparkSession, base_dir: str, top_db: float = 80.0) -> DataFrame:
    """Decibels with a floor ``top_db`` below each clip's peak, and a per-clip [-1, 1] rescale."""
    spec = read_table(spark, base_dir, "spectrograms").select("clip_id", "frames")
    return fo.decibels(spec, top_db).select("clip_id", "db_frames", "minmax_frames")


def model_input_frames(spark: SparkSession, base_dir: str, n: int = 48, lo: float = -79.6482, hi: float = 50.6842, seed: int = 42) -> DataFrame:
    """Every spectrogram as a model input of ``n`` frames: decibels, rescaled so that ``lo`` becomes
    -1 and ``hi`` 1, without clamping.

    A longer clip is cropped: train and valid clips at a keyed random ``start``, all others at the
    head. A shorter one is followed by frames of zeros, as wide as its first frame (16 without any).
    """
    bands = 16
    splits = manifest(spark, base_dir).select("clip_id", F.col("split").isin("train", "valid").alias("random"))
    spec = read_table(spark, base_dir, "spectrograms").select("clip_id", "frames")
    frames = fo.decibels(spec, 80.0).select("clip_id", "db_frames").join(splits, "clip_id", "left")
    spare = F.greatest(F.size("db_frames") - n, F.lit(0))
    drawn = F.floor(keyed_uniform(draw_key(seed, "crop", "clip_id")) * (spare + 1)).cast("int")
    placed = frames.withColumn("start", F.when(F.col("random"), drawn).otherwise(0))
    cut = F.transform(F.slice("db_frames", F.col("start") + 1, F.lit(n)), lambda frame: F.transform(
        frame, lambda db: (2 * (db - lo) / (hi - lo) - 1).cast("float")))
    width = F.coalesce(F.size(F.get("db_frames", F.lit(0))), F.lit(bands))
    zeros = F.array_repeat(F.array_repeat(F.lit(0.0).cast("float"), F.when(width < 0, bands).otherwise(width)), n - F.least(F.size("db_frames"), F.lit(n)))
    return placed.select("clip_id", "start", F.concat(cut, zeros).alias("frames"))


def running_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean and variance of clips per task in clip_id order (the online normaliser)."""
    rows = fo.running_stats(spectrograms_with_task(spark, base_dir), ["task"], "clip_id")
    return rows.select("clip_id", "task", F.col("k").cast("bigint").alias("k"), "mu", "var")


def running_normalize(spark: SparkSession, base_dir: str, max_updates: int = 500) -> DataFrame:
    """Each clip normalised by the running statistics including itself, frozen after
    ``max_updates`` counted clips of its task."""
    out = fo.running_normalize(spectrograms_with_task(spark, base_dir), ["task"], max_updates, "clip_id")
    return out.select("clip_id", "task", "frames")


def normalize_groups(spark: SparkSession, base_dir: str, batch_size: int = 32) -> DataFrame:
    """Z-scores per (batch of 32 valid clips, band) with the sample std."""
    spec = read_table(spark, base_dir, "spectrograms").select("clip_id", "frames")
    return fo.batch_band_normalize(spec, batch_size, 16)


def pool_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, max, mean + max, first-last and first-frame pooling of every spectrogram."""
    return vo.pool_frames(read_table(spark, base_dir, "spectrograms").select("clip_id", "frames"))


def spectral_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight-free clip embeddings: globally standardised frames pooled by mean plus max."""
    spec = read_table(spark, base_dir, "spectrograms").select("clip_id", "frames")
    stats = fo.pooled_stats(fo.clip_moments(spec).withColumn("task", F.lit("all")), ["task"]).first()
    valid = spec.filter(F.col("frames").isNotNull() & vo.rectangular("frames")
                        & F.forall(F.flatten("frames"), lambda x: ~F.isnan(x)))
    if stats is None:
        return valid.select("clip_id", F.lit(0).alias("dim"), F.array().cast("array<double>").alias("embedding"))
    mean, std = stats["mean"], stats["std"]
    normed = valid.withColumn("frames", F.transform("frames", lambda fr: F.transform(
        fr, lambda x: (x.cast("double") - F.lit(mean)) / F.lit(std if std else 1.0))))
    pooled = vo.pool_frames(normed).select("clip_id", F.col("mean_max_vec").alias("embedding"))
    return pooled.select("clip_id", F.size("embedding").alias("dim"), "embedding")


# ---------------------------------------------------------------------------------------------
# Waveform jobs
# ---------------------------------------------------------------------------------------------

def waveforms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "waveforms")


def mono_clips(spark: SparkSession, base_dir: str, mode: str = "mean") -> DataFrame:
    """(clip_id, sample_rate, samples) with every clip reduced to one channel."""
    w = waveforms(spark, base_dir)
    return w.select("clip_id", "sample_rate", sg.mono("samples", "channels", mode).alias("samples"))


def to_mono(spark: SparkSession, base_dir: str, mode: str = "mean") -> DataFrame:
    """Interleaved clips reduced to one channel by channel mean or first channel."""
    return mono_clips(spark, base_dir, mode)


def fit_length(spark: SparkSession, base_dir: str, n: int = 1600, pad: str = "right",
               crop: str = "head") -> DataFrame:
    """Mono clips zero-padded or cropped to exactly ``n`` samples."""
    m = mono_clips(spark, base_dir)
    return m.select("clip_id", sg.fit_length("samples", n, pad, crop).alias("samples"))


def check_audio(spark: SparkSession, base_dir: str, rate: int = 16000, channels: int = 1) -> DataFrame:
    """Format violations of every waveform row and whether it is usable as is."""
    w = waveforms(spark, base_dir).withColumn("violations", sg.audio_violations(rate, channels))
    return w.select("clip_id", "violations", (F.size("violations") == 0).alias("ok"))


def chunk_clips(spark: SparkSession, base_dir: str, size: int = 480, tail: str = "pad") -> DataFrame:
    """Mono clips cut into chunks of ``size`` samples."""
    return sg.chunk_rows(mono_clips(spark, base_dir), size, tail)


def merge_chunk_embeddings(spark: SparkSession, base_dir: str, size: int = 480) -> DataFrame:
    """Clip embeddings as the unweighted mean of per-chunk summary vectors.

    Each padded chunk is embedded as [mean, mean |x|, max, min] of its samples (a stand-in for
    a chunk encoder); the clip embedding is the element-wise mean over its chunks.
    """
    chunks = sg.chunk_rows(mono_clips(spark, base_dir), size, "pad")
    s = F.col("samples")
    n = F.size(s).cast("double")
    emb = F.array(
        F.aggregate(s, F.lit(0.0), lambda a, x: a + x.cast("double")) / n,
        F.aggregate(s, F.lit(0.0), lambda a, x: a + F.abs(x.cast("double"))) / n,
        F.array_max(s).cast("double"), F.array_min(s).cast("double"))
    vecs = chunks.select("clip_id", emb.alias("embedding"))
    merged = vo.elementwise_mean(vecs, "clip_id", "embedding")
    return merged.select("clip_id", F.col("n").cast("int").alias("n_chunks"), "embedding")


def resample_clips(spark: SparkSession, base_dir: str, rate: int = 16000) -> DataFrame:
    """Mono clips brought to one sample rate by band-limited polyphase resampling."""
    _wide_rows(spark)
    return sg.resample(mono_clips(spark, base_dir), rate)


def _spectra(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    _wide_rows(spark)
    w = waveforms(spark, base_dir).select("clip_id", "sample_rate", "channels", "samples")
    return sg.spectra(w, kind)


def log_mel_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """64-band log-mel frames of every mono 16 kHz clip (null for other clips)."""
    return _spectra(spark, base_dir, "mel")


def log_spectrum(spark: SparkSession, base_dir: str) -> DataFrame:
    """513-bin log magnitude frames of every mono 16 kHz clip (null for other clips)."""
    return _spectra(spark, base_dir, "linear")



# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) by naive definitions
# ---------------------------------------------------------------------------------------------

# Mean and population std of every finite cell, per task and overall.
FEATURE_NORM_STATS_SQL = """
WITH t AS (SELECT DISTINCT clip_id, task FROM clip_manifest),
cells AS (SELECT s.clip_id, unnest(flatten(s.frames))::DOUBLE AS x FROM spectrograms s),
f AS (SELECT clip_id, x FROM cells WHERE NOT isnan(x) AND NOT isinf(x))
SELECT task, count(DISTINCT clip_id) AS n_clips, count(*) AS n_cells, avg(x) AS mean, stddev_pop(x) AS std
FROM f JOIN t USING (clip_id) GROUP BY task
UNION ALL
SELECT 'all', count(DISTINCT clip_id), count(*), avg(x), stddev_pop(x) FROM f
"""

# Format violations of every waveform row.
CHECK_AUDIO_SQL = """
WITH v AS (
  SELECT clip_id, list_sort(list_filter([
    CASE WHEN sample_rate <> 16000 THEN 'rate' END,
    CASE WHEN channels <> 1 THEN 'channels' END,
    CASE WHEN decode_error IS NOT NULL THEN 'decode' END,
    CASE WHEN samples IS NULL OR len(samples) = 0 THEN 'empty' END,
    CASE WHEN samples IS NOT NULL AND len(samples) > 0 AND list_bool_and(list_transform(samples, lambda x: x = 0)) THEN 'silent' END,
    CASE WHEN samples IS NOT NULL AND channels > 0 AND len(samples) % channels <> 0 THEN 'length' END], lambda x: x IS NOT NULL))
    AS violations
  FROM waveforms)
SELECT clip_id, violations, len(violations) = 0 AS ok FROM v
"""
