"""Spectrogram feature jobs: statistics, normalisation, decibels, running and batch normalisers.

Frames are ``array<array<float>>``, time first. Per-clip moments are computed with
higher-order array functions inside each row and then merged across clips with the pooled
(Chan et al.) formula, so no cell is ever exploded into its own row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.functions.columns import EPS32, let
from sonicframe.operators.ranking import ordered_position, sums_before
from sonicframe.operators.util import join_keys


def _finite(x):
    return ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))


def finite_cells(frames: str = "frames"):
    """All finite cells of a clip, flattened, as doubles."""
    return F.transform(F.filter(F.flatten(F.col(frames)), lambda x: _finite(x)), lambda x: x.cast("double"))


def clip_moments(df: DataFrame, frames: str = "frames") -> DataFrame:
    """Add per-clip (n, mean, m2) over finite cells: count, mean and sum of squared deviations.

    The finite cells and the mean are bound once per row, so the cost is linear in the cells.
    """
    def moments(cells):
        n = F.size(cells)
        mean = F.when(n > 0, F.aggregate(cells, F.lit(0.0), lambda a, x: a + x) / n)
        return let(mean, lambda m: F.struct(
            n.cast("long").alias("n"), m.alias("mean"),
            F.aggregate(cells, F.lit(0.0), lambda a, x: a + (x - m) * (x - m)).alias("m2")))
    d = df.withColumn("_mom", let(finite_cells(frames), moments))
    return d.select("*", F.col("_mom.n").alias("n"), F.col("_mom.mean").alias("mean"),
                    F.col("_mom.m2").alias("m2")).drop("_mom")


def pooled_stats(moments: DataFrame, by: list[str]) -> DataFrame:
    """Merge per-clip (n, mean, m2) into (n_clips, n_cells, mean, std) per group, population std."""
    m = moments.filter(F.col("n") > 0)
    first = m.groupBy(*by).agg(F.count(F.lit(1)).alias("n_clips"), F.sum("n").alias("n_cells"),
                               (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_gm"))
    j = join_keys(m, first, by)
    second = j.groupBy(*by).agg(F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("_gm")) ** 2).alias("_m2"))
    out = join_keys(first, second, by)
    return out.select(*by, F.col("n_clips").cast("bigint"), F.col("n_cells").cast("bigint"),
                      F.col("_gm").alias("mean"), F.sqrt(F.col("_m2") / F.col("n_cells")).alias("std"))


def map_cells(frames: str, fn):
    """Apply ``fn`` to every cell of a frame sequence, keeping its shape (float cells)."""
    return F.transform(F.col(frames), lambda fr: F.transform(fr, lambda x: fn(x).cast("float")))


def standardize_cells(df: DataFrame, mean: float, std: float, k: float = 1.0, frames: str = "frames") -> DataFrame:
    """(x - mean) / (k std) for every cell; with zero std every non-NaN cell becomes 0."""
    def fn(x):
        if std == 0:
            return F.when(F.isnan(x), x).otherwise(F.lit(0.0))
        return (x.cast("double") - F.lit(mean)) / F.lit(k * std)
    return df.withColumn(frames, map_cells(frames, fn))


def decibels(df: DataFrame, top_db: float = 80.0, frames: str = "frames") -> DataFrame:
    """Natural-log powers to dB with a floor ``top_db`` below each clip's peak, and a per-clip
    min-max rescale of the floored dB to [-1, 1] (0 for a constant clip). NaN stays NaN.

    Each per-clip quantity (dB frames, peak, floored frames, bounds) is bound once as a lambda
    variable, so every step is linear in the clip's cells.
    """
    def db0(x):
        return F.lit(10.0) * F.log10(F.greatest(F.exp(x.cast("double")), F.lit(1e-10)))

    def non_nan(frs):
        return F.filter(F.flatten(frs), lambda x: ~F.isnan(x))

    def floored(d0):
        return let(F.array_max(non_nan(d0)), lambda peak: F.transform(d0, lambda fr: F.transform(
            fr, lambda x: F.when(F.isnan(x), x).otherwise(F.greatest(x, peak - F.lit(top_db))))))

    def outputs(db):
        def scaled(b):
            def mm(x):
                return F.when(F.isnan(x), x).when(b["hi"] == b["lo"], F.lit(0.0)).otherwise(
                    F.lit(2.0) * (x - b["lo"]) / (b["hi"] - b["lo"]) - F.lit(1.0))
            return F.struct(
                F.transform(db, lambda fr: F.transform(fr, lambda x: x.cast("float"))).alias("db_frames"),
                F.transform(db, lambda fr: F.transform(fr, lambda x: mm(x).cast("float"))).alias("minmax_frames"))
        bounds = F.struct(F.array_min(non_nan(db)).alias("lo"), F.array_max(non_nan(db)).alias("hi"))
        return let(bounds, scaled)

    first = F.transform(F.col(frames), lambda fr: F.transform(fr, db0))
    out = let(let(first, floored), outputs)
    d = df.withColumn("_db", out)
    return d.select("*", F.col("_db.db_frames").alias("db_frames"),
                    F.col("_db.minmax_frames").alias("minmax_frames")).drop("_db")


def running_stats(clips: DataFrame, by: list[str], order: str = "clip_id") -> DataFrame:
    """Running statistics of the online normaliser, in ``order`` within each group.

    Only clips with a finite cell count. mu_k is the mean of the clip means m_1..m_k and var_k
    the mean of d_1..d_k with d_j = mean over clip j of (x - mu_j)^2 = v_j + (m_j - mu_j)^2.
    Prefix sums use the block decomposition, so a group of any size spreads over many tasks.
    """
    m = clip_moments(clips).filter(F.col("n") > 0).withColumn("_one", F.lit(1))
    m = m.withColumn("_v", F.col("m2") / F.col("n"))
    s1 = sums_before(m, by, order, ["mean", "_one"])
    s1 = (s1.withColumn("k", (F.col("_one_before") + 1).cast("long"))
          .withColumn("mu", (F.col("mean_before") + F.col("mean")) / F.col("k")))
    s1 = s1.withColumn("_d", F.col("_v") + (F.col("mean") - F.col("mu")) ** 2)
    s2 = sums_before(s1.drop("mean_before", "_one_before"), by, order, ["_d"])
    return s2.withColumn("var", (F.col("_d_before") + F.col("_d")) / F.col("k")) \
        .drop("_d_before", "_d", "_one", "_v")


def running_normalize(clips: DataFrame, by: list[str], max_updates: int = 500, order: str = "clip_id") -> DataFrame:
    """Normalise each clip by the running statistics including itself, frozen after
    ``max_updates`` counted clips: (x - mu) / max(sqrt(var), 2^-23). Clips without a finite
    cell pass through unchanged."""
    stats = running_stats(clips, by, order).select(*by, order, "k", "mu", "var")
    frozen = stats.filter(F.col("k") <= max_updates).groupBy(*by).agg(
        F.max_by(F.struct("mu", "var"), "k").alias("_f"))
    j = join_keys(clips, stats, by + [order], "left")
    j = join_keys(j, frozen, by, "left")
    use_frozen = F.col("k") > max_updates
    mu = F.when(use_frozen, F.col("_f.mu")).otherwise(F.col("mu"))
    var = F.when(use_frozen, F.col("_f.var")).otherwise(F.col("var"))
    j = j.withColumn("_mu", mu).withColumn("_sd", F.greatest(F.sqrt(var), F.lit(EPS32)))
    normed = map_cells("frames", lambda x: (x.cast("double") - F.col("_mu")) / F.col("_sd"))
    return j.withColumn("frames", F.when(F.col("k").isNull(), F.col("frames")).otherwise(normed)) \
        .drop("k", "mu", "var", "_f", "_mu", "_sd")


def valid_band_clips(df: DataFrame, bands: int = 16, finite: bool = True, frames: str = "frames") -> DataFrame:
    """Clips with non-empty frames of exactly ``bands`` values, all finite when asked."""
    f = F.col(frames)
    ok = f.isNotNull() & (F.size(f) > 0) & F.forall(f, lambda fr: F.size(fr) == bands)
    if finite:
        ok = ok & F.forall(F.flatten(f), lambda x: _finite(x))
    return df.filter(ok)


def batch_band_normalize(df: DataFrame, batch_size: int = 32, bands: int = 16) -> DataFrame:
    """Z-score cells per (batch, band) with the sample std; batches of valid clips by clip_id."""
    d = ordered_position(valid_band_clips(df, bands), [], ["clip_id"], "clip_id", "_p")
    d = d.withColumn("batch_id", ((F.col("_p") - 1) / batch_size).cast("int")).drop("_p")
    f = F.col("frames")
    per_band = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda j: F.struct(
        j.alias("band"),
        F.aggregate(f, F.lit(0.0), lambda a, fr: a + F.get(fr, j).cast("double")).alias("s")))
    cells = d.select("clip_id", "batch_id", F.size(f).alias("t"), F.posexplode(per_band).alias("_i", "b"), "frames")
    cells = cells.select("clip_id", "batch_id", "t", F.col("b.band").alias("band"),
                         (F.col("b.s") / F.col("t")).alias("cm"), "frames")
    cells = cells.withColumn("cm2", F.aggregate(F.col("frames"), F.lit(0.0), lambda a, fr: a + (
        F.get(fr, F.col("band")).cast("double") - F.col("cm")) ** 2)).drop("frames")
    g1 = cells.groupBy("batch_id", "band").agg(F.sum("t").alias("N"), (F.sum(F.col("t") * F.col("cm")) / F.sum("t")).alias("M"))
    j = cells.join(g1, ["batch_id", "band"])
    g2 = j.groupBy("batch_id", "band", "N", "M").agg(F.sum(F.col("cm2") + F.col("t") * (F.col("cm") - F.col("M")) ** 2).alias("M2"))
    sd = F.when(F.col("N") > 1, F.sqrt(F.col("M2") / (F.col("N") - 1)))
    g2 = g2.withColumn("sd", F.when(sd.isNull() | (sd < EPS32), F.lit(EPS32)).otherwise(sd))
    stats = g2.groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct("band", "M", "sd"))).alias("_st"))
    out = d.join(stats, "batch_id")
    normed = F.transform(F.col("frames"), lambda fr: F.zip_with(fr, F.col("_st"), lambda x, st: (
        (x.cast("double") - st["M"]) / st["sd"]).cast("float")))
    return out.select("clip_id", "batch_id", normed.alias("frames"))
