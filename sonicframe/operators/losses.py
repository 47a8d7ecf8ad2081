"""Rating losses scored over prediction tables, per batch.

The training objectives of the rating model are re-expressed as aggregates over a table of
(group, e, weight) rows, where ``e`` is the prediction error on the scaled [-1, 1] range and
the group is usually (run_id, batch_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def normalized_weight(df: DataFrame, weight: str, by: list[str], out: str = "w") -> DataFrame:
    """Divide ``weight`` by its sum within each group."""
    return df.withColumn(out, F.col(weight) / F.sum(weight).over(Window.partitionBy(*by)))


def clipped_mse(df: DataFrame, e: str, w: str, by: list[str], tau: float = 0.25) -> DataFrame:
    """Clipped squared error per group: e^2 where |e| > tau, else 0.

    unweighted is the plain mean, weighted the sum of normalised weights times the clipped
    loss, and compat the unweighted value divided by the group size (the form in which a
    column of weights broadcast against a row of losses cancels out).
    """
    c = F.when(F.abs(F.col(e)) > tau, F.col(e) * F.col(e)).otherwise(F.lit(0.0))
    return (df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("b"),
        F.avg(c).alias("unweighted"),
        (F.sum(F.col(w) * c) / F.sum(w)).alias("weighted"))
        .withColumn("compat", F.col("unweighted") / F.col("b")))


def pairwise_margin_loss(df: DataFrame, e: str, w: str, by: list[str], margin: float = 0.1) -> DataFrame:
    """Sum over ordered pairs of max(0, |e_i - e_j| - margin), over 2 B^2, per group.

    Computed without pairs: with s_i = 1 (unweighted) or sqrt(w_i) (weighted), the loss is
    sum_i s_i ((e_i - margin) S_i - T_i) / B^2, where S_i and T_i sum s_j and s_j e_j over rows
    with e_j <= e_i - margin: a range frame over the rows ordered by e.
    """
    part = ", ".join(f"`{c}`" for c in by)
    frame = (f"OVER (PARTITION BY {part} ORDER BY `{e}` "
             f"RANGE BETWEEN UNBOUNDED PRECEDING AND {float(margin)!r} PRECEDING)")
    scored = (df.withColumn("_s", F.sqrt(F.col(w)))
              .withColumn("_S1", F.coalesce(F.expr(f"count(1) {frame}").cast("double"), F.lit(0.0)))
              .withColumn("_T1", F.coalesce(F.expr(f"sum(`{e}`) {frame}"), F.lit(0.0)))
              .withColumn("_Sw", F.coalesce(F.expr(f"sum(_s) {frame}"), F.lit(0.0)))
              .withColumn("_Tw", F.coalesce(F.expr(f"sum(_s * `{e}`) {frame}"), F.lit(0.0))))
    em = F.col(e) - F.lit(margin)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("b"),
        F.sum(em * F.col("_S1") - F.col("_T1")).alias("_u"),
        F.sum(F.col("_s") * (em * F.col("_Sw") - F.col("_Tw"))).alias("_w"),
    ).select(*by, "b",
             (F.col("_u") / (F.col("b").cast("double") ** 2)).alias("unweighted"),
             (F.col("_w") / (F.col("b").cast("double") ** 2)).alias("weighted"))


def softmax_cross_entropy(logits: str, target: str):
    """Soft-label cross-entropy of one row, averaged over classes: -sum(t log softmax(z)) / C.

    The log-normaliser is computed once per row and bound as a lambda variable, so the cost is
    linear in the class count.
    """
    from sonicframe.functions.columns import let, log_sum_exp
    z = F.col(logits)
    total = let(log_sum_exp(z), lambda lse: F.aggregate(
        F.zip_with(z, F.col(target), lambda v, t: -t * (v - lse)), F.lit(0.0), lambda acc, v: acc + v))
    return total / F.size(z)


def binary_cross_entropy_sum(logits: str, target: str):
    """Sum over cells of the numerically stable BCE with logits: max(z,0) - z t + log1p(e^-|z|)."""
    cells = F.zip_with(F.col(logits), F.col(target),
                       lambda z, t: F.greatest(z, F.lit(0.0)) - z * t + F.log1p(F.exp(-F.abs(z))))
    return F.aggregate(cells, F.lit(0.0), lambda acc, v: acc + v)
