"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
              null_safe: bool = True) -> DataFrame:
    """Join on equal key columns, treating nulls as equal when ``null_safe``.

    The right side's keys are renamed first, so joining a table with an aggregate derived from
    it never produces ambiguous column references.
    """
    r = right
    renamed = []
    for i, k in enumerate(keys):
        tmp = f"__rk{i}"
        r = r.withColumnRenamed(k, tmp)
        renamed.append(tmp)
    conds = [(F.col(k).eqNullSafe(F.col(t)) if null_safe else (F.col(k) == F.col(t)))
             for k, t in zip(keys, renamed)]
    cond = reduce(lambda a, b: a & b, conds) if conds else F.lit(True)
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*renamed)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def one_row(df: DataFrame) -> Column:
    """The single row of ``df`` (a global aggregate) as a struct column usable on any row.

    Spark plans this as a scalar subquery: the aggregate runs once and its value is inlined
    into the consuming projection, so attaching it costs neither a join nor a shuffle. Only
    use it for results of bounded size (per-dimension statistics, per-class parameters).
    Spark does not accept a subquery inside a higher-order function, so project it into a
    column before array functions such as ``transform`` read it.
    """
    return df.select(F.struct(*[F.col(c) for c in df.columns])).scalar()
