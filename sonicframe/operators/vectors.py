"""Embedding-table operators: standardisation, normalisations, frame pooling, chunk merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.functions.columns import let, log_sum_exp
from sonicframe.functions.vectors import l2_norm
from sonicframe.operators.util import one_row


def dimension_stats(fit: DataFrame, vec: str = "embedding") -> DataFrame:
    """One row (mean array, std array): per-dimension mean and population std of ``fit``.

    The work is distributed over (row, dimension) cells; only one value per dimension is
    gathered into the final arrays.
    """
    cells = fit.select(F.posexplode(vec).alias("_d", "_x"))
    per_dim = cells.groupBy("_d").agg(F.avg(F.col("_x").cast("double")).alias("_m"),
                                      F.stddev_pop(F.col("_x").cast("double")).alias("_s"))
    stacked = per_dim.agg(F.array_sort(F.collect_list(F.struct("_d", "_m", "_s"))).alias("_a"))
    return stacked.select(F.transform("_a", lambda s: s["_m"]).alias("mean"),
                          F.transform("_a", lambda s: s["_s"]).alias("std"))


def standardize(df: DataFrame, stats: DataFrame, vec: str = "embedding", out: str = "embedding") -> DataFrame:
    """(x - mean) / std per dimension; a dimension with zero std is only centred. Statistics of no
    vectors at all standardise nothing: there are no rows then.

    ``stats`` is the one-row result of :func:`dimension_stats`; it enters the projection as a
    scalar subquery, so the rows are neither joined nor shuffled.
    """
    z = F.zip_with(F.zip_with(vec, "_st.mean", lambda x, m: x.cast("double") - m), "_st.std",
                   lambda c, s: F.when(s == 0, c).otherwise(c / s))
    return df.withColumn("_st", one_row(stats)).filter(F.size("_st.mean") > 0).withColumn(out, z).drop("_st")


def vector_normalizations(df: DataFrame, vec: str = "embedding") -> DataFrame:
    """L2, softmax, log-softmax, sigmoid and tanh of a vector column.

    A NaN element makes the whole L2, softmax and log-softmax vector NaN and only that element
    NaN in sigmoid and tanh. The norm and the log-normaliser are computed once per row and
    bound as lambda variables, so every output is linear in the vector length.
    """
    x = F.col(vec)
    scalars = F.struct(l2_norm(x).alias("norm"), log_sum_exp(x).alias("lse"))
    norms = let(scalars, lambda p: F.struct(
        F.transform(x, lambda v: v.cast("double") / F.greatest(p["norm"], F.lit(1e-12))).alias("l2"),
        F.transform(x, lambda v: F.exp(v.cast("double") - p["lse"])).alias("softmax"),
        F.transform(x, lambda v: v.cast("double") - p["lse"]).alias("log_softmax")))
    return df.select(
        "*",
        F.when(x.isNotNull(), norms).alias("_n"),
        F.transform(x, lambda v: F.lit(1.0) / (F.lit(1.0) + F.exp(-v.cast("double")))).alias("sigmoid"),
        F.transform(x, lambda v: F.tanh(v.cast("double"))).alias("tanh"),
    ).select("*", F.col("_n.l2").alias("l2"), F.col("_n.softmax").alias("softmax"),
             F.col("_n.log_softmax").alias("log_softmax")).drop("_n")


def rectangular(frames: str = "frames"):
    """True when a frame sequence is non-empty and all frames have the first frame's length."""
    f = F.col(frames)
    return (F.size(f) > 0) & F.forall(f, lambda fr: F.size(fr) == F.size(F.element_at(f, 1)))


def pool_frames(df: DataFrame, frames: str = "frames") -> DataFrame:
    """Per-band temporal pooling: mean, max, mean + max, mean of first and last, first frame.

    Empty or ragged clips get null outputs. A NaN cell makes its band NaN in the mean and max.
    """
    f = F.col(frames)
    ok = f.isNotNull() & rectangular(frames)
    n_frames = F.size(f).cast("double")
    bands = F.sequence(F.lit(0), F.size(F.element_at(f, 1)) - 1)
    mean_v = F.transform(bands, lambda j: F.aggregate(f, F.lit(0.0), lambda acc, fr: acc + F.get(fr, j).cast("double")) / n_frames)
    max_v = F.transform(bands, lambda j: F.array_max(F.transform(f, lambda fr: F.get(fr, j).cast("double"))))
    first = F.transform(F.element_at(f, 1), lambda v: v.cast("double"))
    last = F.transform(F.element_at(f, -1), lambda v: v.cast("double"))
    pooled = df.select("clip_id", F.when(ok, mean_v).alias("mean_vec"), F.when(ok, max_v).alias("max_vec"),
                       F.when(ok, F.zip_with(first, last, lambda a, b: (a + b) / 2.0)).alias("first_last_vec"),
                       F.when(ok, first).alias("first_vec"))
    return pooled.select("clip_id", "mean_vec", "max_vec",
                         F.zip_with("mean_vec", "max_vec", lambda a, b: a + b).alias("mean_max_vec"),
                         "first_last_vec", "first_vec")


def elementwise_mean(df: DataFrame, key: str, vec: str) -> DataFrame:
    """Element-wise unweighted mean of the vectors of each key, with their count.

    Aggregates (key, dimension) cells, so no group of vectors is gathered in one place.
    """
    n = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    cells = df.select(key, F.posexplode(vec).alias("_d", "_x"))
    means = cells.groupBy(key, "_d").agg(F.avg(F.col("_x").cast("double")).alias("_m"))
    vecs = means.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_d", "_m"))).alias("_a"))
    return vecs.join(n, key).select(key, F.col("_n").cast("int").alias("n"),
                                    F.transform("_a", lambda s: s["_m"]).alias(vec))
