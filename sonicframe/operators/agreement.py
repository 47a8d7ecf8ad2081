"""Rating agreement: Spearman, Pearson, Kendall tau-b, MSE and pair count, per group.

Rows are first reduced to weighted cells ``(group, x, y, w)``: predictions carry two decimals
and ratings are means of a few integer votes, so the cell table is far smaller than the pair
table, and every metric below is computed from it.

Kendall's ``C - D`` (concordant less discordant pairs) is exact and never enumerates pairs.
Cells get an x-block and a y-block from quantile cut points (equal values share a block) and
the sum splits into four disjoint parts, each computed by an O(n log^2 n) NumPy count inside
``applyInPandas``:

1. pairs in the same x-block and y-block, on (x, y);
2. pairs in the same x-block but different y-blocks, on (x, y-block);
3. pairs in different x-blocks but the same y-block, on (x-block, y);
4. pairs in different x-blocks and y-blocks, on the small grid of block totals.

Parts 2 to 4 are pre-aggregated before the shuffle, so a value shared by a third of all rows
still becomes only a handful of cells.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonicframe.functions.columns import is_valid_number
from sonicframe.operators.ranking import MAX_VALUES_PER_BLOCK, block_bounds, block_of, rank_counts
from sonicframe.operators.util import join_keys, union_all

METRICS = ("SRCC", "LCC", "KTAU", "MSE", "N")


def _sequence_sign_sum(r: np.ndarray, w: np.ndarray, n_r: int, exact: bool) -> float | int:
    """Sum over positions i < j of w_i w_j sign(r_j - r_i), by a bottom-up merge count."""
    n = len(r)
    pos = np.arange(n, dtype=np.int64)
    total = 0
    width = 1
    stride = n_r + 1
    wd = w if exact else w.astype(np.float64)
    while width < n:
        blk = pos // (2 * width)
        right = ((pos // width) % 2) == 1
        left = ~right
        key_l = blk[left] * stride + r[left]
        order = np.argsort(key_l, kind="stable")
        key_l = key_l[order]
        cum = np.concatenate([[0], np.cumsum(wd[left][order])])
        base = blk[right] * stride
        r_r = r[right]
        lo = np.searchsorted(key_l, base, "left")
        eq_lo = np.searchsorted(key_l, base + r_r, "left")
        eq_hi = np.searchsorted(key_l, base + r_r, "right")
        hi = np.searchsorted(key_l, base + stride, "left")
        less = cum[eq_lo] - cum[lo]
        greater = cum[hi] - cum[eq_hi]
        part = np.dot(wd[right], less - greater)
        total += int(part) if exact else float(part)
        width *= 2
    return total


def concordance(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> float | int:
    """Weighted concordant less discordant pairs: sum over pairs of w_i w_j sign(dx) sign(dy)."""
    if len(x) < 2:
        return 0
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    w = np.asarray(w, dtype=np.int64)
    # Merge repeated (x, y) cells, then order by x and y.
    cells = pd.DataFrame({"x": x, "y": y, "w": w}).groupby(["x", "y"], sort=True, as_index=False)["w"].sum()
    if len(cells) < 2:
        return 0
    cx = cells["x"].to_numpy()
    ry = np.unique(cells["y"].to_numpy(), return_inverse=True)[1].astype(np.int64)
    cw = cells["w"].to_numpy().astype(np.int64)
    exact = float(cw.sum()) < 2.0 ** 31
    if not exact:
        cw = cw.astype(np.float64)
    total = _sequence_sign_sum(ry, cw, int(ry.max()) + 1, exact)
    # Pairs sharing x are sorted by ascending y, so each was counted +1; remove them.
    gw = pd.Series(cw).groupby(cx).agg(["sum"])["sum"].to_numpy()
    if exact:
        same_x = (int(np.dot(gw, gw)) - int(np.dot(cw, cw))) // 2
    else:
        same_x = (float(np.dot(gw, gw)) - float(np.dot(cw, cw))) / 2.0
    return total - same_x


def _concordance_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    keys = pdf.iloc[:1][["_gkey", "part", "k1", "k2"]].reset_index(drop=True)
    cd = concordance(pdf["a"].to_numpy(), pdf["b"].to_numpy(), pdf["w"].to_numpy())
    keys["cd"] = float(cd)
    return keys


def weighted_cells(pairs: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """Distinct (by..., x, y) with their row counts ``w``."""
    return pairs.groupBy(*by, x, y).agg(F.count(F.lit(1)).alias("w"))


def concordant_minus_discordant(cells: DataFrame, x: str, y: str, by: list[str],
                                max_per_block: int = MAX_VALUES_PER_BLOCK) -> DataFrame:
    """Exact C - D per group from weighted cells, as columns (by..., cd)."""
    n_cells = cells.count()
    bounds = block_bounds(cells, [x, y], n_cells, max_per_block)
    gcol = F.struct(*[F.col(c) for c in by]) if by else F.lit(0)
    c = cells.select(F.to_json(F.struct(gcol.alias("_gkey"))).alias("_gkey"),
                     F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
                     F.col("w").cast("long").alias("w"),
                     block_of(x, bounds[x]).alias("bx"), block_of(y, bounds[y]).alias("by"))
    p1 = c.select("_gkey", F.lit(1).alias("part"), F.col("bx").alias("k1"), F.col("by").alias("k2"),
                  F.col("x").alias("a"), F.col("y").alias("b"), "w")
    p2 = (c.groupBy("_gkey", "bx", "x", "by").agg(F.sum("w").alias("w"))
          .select("_gkey", F.lit(2).alias("part"), F.col("bx").alias("k1"), F.lit(0).alias("k2"),
                  F.col("x").alias("a"), F.col("by").cast("double").alias("b"), "w"))
    p3 = (c.groupBy("_gkey", "by", "bx", "y").agg(F.sum("w").alias("w"))
          .select("_gkey", F.lit(3).alias("part"), F.col("by").alias("k1"), F.lit(0).alias("k2"),
                  F.col("bx").cast("double").alias("a"), F.col("y").alias("b"), "w"))
    p4 = (c.groupBy("_gkey", "bx", "by").agg(F.sum("w").alias("w"))
          .select("_gkey", F.lit(4).alias("part"), F.lit(0).alias("k1"), F.lit(0).alias("k2"),
                  F.col("bx").cast("double").alias("a"), F.col("by").cast("double").alias("b"), "w"))
    parts = [p1] if not (bounds[x] or bounds[y]) else [p1, p2, p3, p4]
    out_schema = "_gkey string, part int, k1 int, k2 int, cd double"
    counted = (union_all(parts).groupBy("_gkey", "part", "k1", "k2")
               .applyInPandas(_concordance_groups, schema=out_schema))
    summed = counted.groupBy("_gkey").agg(F.sum("cd").alias("cd"))
    # Attach group columns back through the json key of the distinct groups.
    groups = cells.select(*by).distinct().withColumn(
        "_gkey", F.to_json(F.struct((F.struct(*[F.col(k) for k in by]) if by else F.lit(0)).alias("_gkey"))))
    return groups.join(summed, "_gkey", "left").drop("_gkey").withColumn("cd", F.coalesce("cd", F.lit(0.0)))


def _tie_pairs(cells: DataFrame, col: str, by: list[str]) -> DataFrame:
    t = cells.groupBy(*by, col).agg(F.sum("w").cast("double").alias("t"))
    return t.groupBy(*by).agg(F.sum(F.col("t") * (F.col("t") - 1.0) / 2.0).alias(f"ties_{col}"))


def _guarded_ratio(num: Column, den_a: Column, den_b: Column) -> Column:
    """num / sqrt(den_a * den_b), and 0.0 when either factor is zero."""
    return (F.when((den_a <= 0) | (den_b <= 0), F.lit(0.0))
            .otherwise(num / F.sqrt(den_a * den_b)))


def agreement_by_group(pairs: DataFrame, x: str, y: str, by: list[str] | None = None,
                       max_per_block: int = MAX_VALUES_PER_BLOCK, materialize=None) -> DataFrame:
    """SRCC, LCC, KTAU, MSE and N per group of valid (x, y) pairs.

    ``pairs`` must already exclude null and NaN values. Returns (by..., srcc, lcc, ktau, mse, n);
    groups with fewer than two pairs get null metrics.
    """
    by = list(by or [])
    cells = weighted_cells(pairs, x, y, by).withColumnRenamed(x, "x").withColumnRenamed(y, "y")
    return agreement_from_cells(cells, by, max_per_block, materialize)


def agreement_from_cells(cells: DataFrame, by: list[str] | None = None,
                         max_per_block: int = MAX_VALUES_PER_BLOCK, materialize=None) -> DataFrame:
    """The metrics of :func:`agreement_by_group` from weighted cells (by..., x, y, w).

    ``materialize`` may persist the cell table once (for example ``DataFrame.checkpoint``), since
    every metric branch reads it.
    """
    by = list(by or [])
    if materialize is not None:
        cells = materialize(cells)

    stats = cells.groupBy(*by).agg(
        F.sum("w").alias("n"),
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mx"),
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("my"))
    centred = join_keys(cells, stats, by)
    dx = F.col("x") - F.col("mx")
    dy = F.col("y") - F.col("my")
    moments = centred.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.sum(F.col("w") * dx * dy).alias("sxy"),
        F.sum(F.col("w") * dx * dx).alias("sxx"),
        F.sum(F.col("w") * dy * dy).alias("syy"),
        F.sum(F.col("w") * (F.col("x") - F.col("y")) * (F.col("x") - F.col("y"))).alias("sse"))

    # Spearman: average ranks of x and of y within the group, centred on (N + 1) / 2.
    rx = rank_counts(cells.groupBy(*by, "x").agg(F.sum("w").alias("t")), by, "x", "t", max_per_block)
    ry = rank_counts(cells.groupBy(*by, "y").agg(F.sum("w").alias("t")), by, "y", "t", max_per_block)
    ranked = join_keys(join_keys(cells, rx.select(*by, "x", F.col("rank_avg").alias("rx")), by + ["x"]),
                       ry.select(*by, "y", F.col("rank_avg").alias("ry")), by + ["y"])
    ranked = join_keys(ranked, stats.select(*by, "n"), by)
    cr = (F.col("n").cast("double") + 1.0) / 2.0
    rmom = ranked.groupBy(*by).agg(
        F.sum(F.col("w") * (F.col("rx") - cr) * (F.col("ry") - cr)).alias("rxy"),
        F.sum(F.col("w") * (F.col("rx") - cr) * (F.col("rx") - cr)).alias("rxx"),
        F.sum(F.col("w") * (F.col("ry") - cr) * (F.col("ry") - cr)).alias("ryy"))

    cd = concordant_minus_discordant(cells, "x", "y", by, max_per_block)
    tx = _tie_pairs(cells, "x", by)
    ty = _tie_pairs(cells, "y", by)

    out = moments
    for part in (rmom, cd, tx, ty):
        out = join_keys(out, part, by, "left")
    out = out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    n = F.col("n").cast("double")
    n0 = n * (n - 1.0) / 2.0
    enough = F.col("n") >= 2
    return out.select(
        *by,
        F.when(enough, _guarded_ratio(F.col("rxy"), F.col("rxx"), F.col("ryy"))).alias("srcc"),
        F.when(enough, _guarded_ratio(F.col("sxy"), F.col("sxx"), F.col("syy"))).alias("lcc"),
        F.when(enough, _guarded_ratio(F.col("cd"), n0 - F.col("ties_x"), n0 - F.col("ties_y"))).alias("ktau"),
        F.when(enough, F.col("sse") / n).alias("mse"),
        F.col("n").cast("bigint").alias("n"))


def valid_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Drop pairs where either side is null or NaN; infinities stay."""
    return df.filter(is_valid_number(x) & is_valid_number(y))


def agreement_report(cells: DataFrame, max_per_block: int = MAX_VALUES_PER_BLOCK,
                     materialize=None) -> DataFrame:
    """The five-row metric report (metric, value) from weighted cells (x, y, w).

    Fails when fewer than two valid pairs remain.
    """
    row = agreement_from_cells(cells, [], max_per_block, materialize)
    checked = row.select(
        F.when(F.col("n") < 2, F.raise_error(F.lit("agreement report needs at least two valid pairs")))
        .otherwise(F.col("n")).alias("n"), "srcc", "lcc", "ktau", "mse")
    stacked = checked.select(F.explode(F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(m).alias("metric"), F.col(m.lower()).cast("double").alias("value"))
          for i, m in enumerate(METRICS)])).alias("r"))
    return stacked.select(F.col("r.metric").alias("metric"), F.col("r.value").alias("value"))
