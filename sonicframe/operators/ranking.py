"""Average ranks and block boundaries without single-partition windows.

A window with no PARTITION BY sends every row to one task. Ranks here are computed on the
distinct values of each group only, and when those are many they are cut into ordered blocks
at approximate quantiles: a window runs inside each block and small per-block totals supply
the offsets. Boundaries only change the balance of the work, never the result.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonicframe.operators.util import join_keys

# Distinct values one task may rank in a single window partition.
MAX_VALUES_PER_BLOCK = 250_000
# The same for rows that carry arrays, such as the frames of a clip, and so take kilobytes each.
MAX_WIDE_ROWS_PER_BLOCK = 4096


def block_bounds(df: DataFrame, cols: list[str], n_rows: int,
                 max_per_block: int = MAX_VALUES_PER_BLOCK) -> dict[str, list[float]]:
    """Approximate quantile cut points per column so each block holds about ``max_per_block`` rows.

    Returns no cut points when everything fits in one block. Only the cut points (at most a few
    thousand numbers) reach the driver.
    """
    n_blocks = max(1, math.ceil(n_rows / max(1, max_per_block)))
    if n_blocks <= 1:
        return {c: [] for c in cols}
    n_blocks = min(n_blocks, 4096)
    probs = [i / n_blocks for i in range(1, n_blocks)]
    qs = df.approxQuantile(cols, probs, 1.0 / (4 * n_blocks))
    return {c: sorted({float(v) for v in q if v is not None and not math.isnan(v)})
            for c, q in zip(cols, qs)}


def block_of(col, bounds: list[float]) -> Column:
    """Block number of a value: how many cut points lie strictly below it.

    Equal values always fall in the same block, and blocks are ordered like the values.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < c)).cast("int")


def rank_counts(counts: DataFrame, by: list[str], value: str, count: str = "t",
                max_per_block: int = MAX_VALUES_PER_BLOCK) -> DataFrame:
    """Add ``rank_avg`` to a table of distinct (by..., value) with row counts ``count``.

    rank_avg = rows with a smaller value in the group + (count + 1) / 2, i.e. the 1-based
    ascending rank with ties sharing the mean of their positions.
    """
    n = counts.count()
    bounds = block_bounds(counts, [value], n, max_per_block)[value]
    blk = "_rank_block"
    c = counts.withColumn(blk, block_of(value, bounds))
    w_in = Window.partitionBy(*by, blk).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_before", F.coalesce(F.sum(count).over(w_in), F.lit(0)))
    if bounds:
        totals = c.groupBy(*by, blk).agg(F.sum(count).alias("_blk_total"))
        w_blk = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.withColumn("_offset", F.coalesce(F.sum("_blk_total").over(w_blk), F.lit(0)))
        offsets = offsets.drop("_blk_total")
        c = join_keys(c, offsets, by + [blk])
    else:
        c = c.withColumn("_offset", F.lit(0))
    return (c.withColumn("rank_avg", F.col("_offset").cast("double") + F.col("_before").cast("double")
                         + (F.col(count).cast("double") + 1.0) / 2.0)
            .drop(blk, "_before", "_offset"))


def average_rank(df: DataFrame, value: str, by: list[str] | None = None,
                 max_per_block: int = MAX_VALUES_PER_BLOCK) -> DataFrame:
    """Add ``rank_avg`` and ``n_tied`` to every row: ascending rank of ``value`` within ``by``.

    Rows with equal values share the mean of the positions they occupy (30, 10, 20, 20 gives
    4, 1, 2.5, 2.5). Null-valued group keys form their own group.
    """
    by = list(by or [])
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n_tied"))
    ranked = rank_counts(counts, by, value, "n_tied", max_per_block)
    return join_keys(df, ranked, by + [value])


def ordered_position(df: DataFrame, by: list[str], order: list, block_col: str,
                     out: str = "position", max_per_block: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within ``by`` under the total order ``order``.

    ``block_col`` is a numeric column that is non-decreasing along ``order`` (normally its first
    key); rows are cut into blocks of it, numbered inside each block by ``row_number`` and
    shifted by the sizes of the earlier blocks. Large groups therefore never meet in one task.
    Blocks have fewer rows if these carry arrays, so that their bytes are bounded too.
    """
    by = list(by or [])
    if max_per_block is None:
        wide = any(isinstance(f.dataType, T.ArrayType) for f in df.schema)
        max_per_block = MAX_WIDE_ROWS_PER_BLOCK if wide else MAX_VALUES_PER_BLOCK
    n = df.count()
    bounds = block_bounds(df, [block_col], n, max_per_block)[block_col]
    blk = "_pos_block"
    d = df.withColumn(blk, block_of(block_col, bounds))
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy(*by, blk).orderBy(*order)))
    if bounds:
        totals = d.groupBy(*by, blk).agg(F.count(F.lit(1)).alias("_blk_total"))
        w_blk = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
        offsets = (totals.withColumn("_offset", F.coalesce(F.sum("_blk_total").over(w_blk), F.lit(0)))
                   .drop("_blk_total"))
        d = join_keys(d, offsets, by + [blk])
    else:
        d = d.withColumn("_offset", F.lit(0))
    return d.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long")).drop(blk, "_rn", "_offset")


def sums_before(df: DataFrame, by: list[str], value: str, cols: list[str], descending: bool = False,
                max_per_block: int = MAX_VALUES_PER_BLOCK) -> DataFrame:
    """For rows distinct on (by..., value), add ``<col>_before``: the sum of ``col`` over rows of
    the group that come strictly earlier in the order of ``value`` (descending if asked).

    Uses the same block decomposition as :func:`rank_counts`, so a group of any size is spread
    over many tasks.
    """
    by = list(by or [])
    key = "_sb_key"
    d = df.withColumn(key, -F.col(value) if descending else F.col(value))
    n = d.count()
    bounds = block_bounds(d, [key], n, max_per_block)[key]
    blk = "_sb_block"
    d = d.withColumn(blk, block_of(key, bounds))
    w_in = Window.partitionBy(*by, blk).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    for c in cols:
        d = d.withColumn(f"{c}_before", F.coalesce(F.sum(c).over(w_in), F.lit(0)))
    if bounds:
        totals = d.groupBy(*by, blk).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
        w_blk = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
        for c in cols:
            totals = totals.withColumn(f"_o_{c}", F.coalesce(F.sum(f"_t_{c}").over(w_blk), F.lit(0)))
        totals = totals.drop(*[f"_t_{c}" for c in cols])
        d = join_keys(d, totals, by + [blk])
        for c in cols:
            d = d.withColumn(f"{c}_before", F.col(f"{c}_before") + F.col(f"_o_{c}")).drop(f"_o_{c}")
    return d.drop(key, blk)
