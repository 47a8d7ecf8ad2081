"""Array-column math for embeddings and frame sequences (higher-order SQL functions)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))


def is_finite_vector(col, dim: int | None = None) -> Column:
    """Non-null, optionally of length ``dim``, and every element finite."""
    c = _c(col)
    ok = c.isNotNull() & F.forall(c, lambda x: x.isNotNull() & _finite(x))
    if dim is not None:
        ok = ok & (F.size(c) == dim)
    return ok


def is_nonzero_vector(col) -> Column:
    return F.exists(_c(col), lambda x: x != 0)


def usable_vector(col, dim: int = 32) -> Column:
    """A vector that can enter cosine arithmetic: right length, finite, not all zero."""
    return is_finite_vector(col, dim) & is_nonzero_vector(col)


def to_double_array(col) -> Column:
    return F.transform(_c(col), lambda x: x.cast("double"))


def dot(a, b) -> Column:
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def sum_squares(a) -> Column:
    return F.aggregate(_c(a), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(a) -> Column:
    return F.sqrt(sum_squares(a))


def unit(a) -> Column:
    """Vector divided by its L2 norm (callers exclude zero vectors); the norm is computed once."""
    from sonicframe.functions.columns import let
    return let(l2_norm(a), lambda n: F.transform(_c(a), lambda x: x.cast("double") / n))


def cosine(a, b) -> Column:
    return dot(a, b) / (l2_norm(a) * l2_norm(b))
