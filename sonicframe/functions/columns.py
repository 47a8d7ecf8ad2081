"""Column expressions for text cleaning, split spellings, scores and keyed random draws.

All helpers return ``pyspark.sql.Column`` objects built from JVM-side functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Float32 machine epsilon, 2^-23: the additive floor used inside logarithms and as the
# smallest standard deviation.
EPS32 = 2.0 ** -23

# Spellings of the validation split that are folded to 'valid'.
VALID_SPELLINGS = ("valid", "validation", "val")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def strip_slash(col) -> Column:
    """Remove leading '/' characters from a relative path."""
    return F.regexp_replace(_c(col), r"^/+", "")


def pair_key(wav: str, text: str) -> Column:
    """16 bytes that stand for a clip name and a text: half of their SHA-256, and none when either is null.

    The name's length tells apart pairs that only split the same characters elsewhere.
    """
    both = F.concat(F.octet_length(wav).cast("string"), F.lit(":"), F.col(wav), F.col(text))
    # Never null, so that a join does not compute it a second time to drop nulls.
    return F.coalesce(F.unhex(F.substring(F.sha2(both, 256), 1, 32)), F.lit(b""))


def clean_path(col) -> Column:
    """Manifest path: surrounding white space trimmed and leading '/' removed."""
    return strip_ws(strip_slash(strip_ws(col)))


def clean_split(col) -> Column:
    """One spelling per split: 'train' and 'test' kept, validation spellings to 'valid'."""
    c = _c(col)
    folded = F.lower(strip_ws(c))
    return (F.when(c.isin("train", "test"), c)
            .when(folded.isin(*VALID_SPELLINGS), F.lit("valid"))
            .otherwise(F.lit(None).cast("string")))


def base_name(col) -> Column:
    """Last '/'-separated segment of a path."""
    return F.regexp_extract(_c(col), r"([^/]*)$", 1)


def stem(col) -> Column:
    """Base name without its last '.suffix'."""
    return F.regexp_replace(base_name(col), r"\.[^.]*$", "")


def is_valid_number(col) -> Column:
    """Neither null nor NaN (Spark treats NaN = NaN as true, so test it explicitly)."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def keyed_uniform(key) -> Column:
    """Reproducible uniform draw in (0, 1) from a text key.

    u = (h + 0.5) / 2^32 with h the integer value of the first eight hex digits of md5(key).
    Unlike ``rand()``, the draw does not depend on partitioning or row order.
    """
    h = F.conv(F.substring(F.md5(_c(key).cast("string")), 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(4294967296.0)


def draw_key(seed, purpose: str, key) -> Column:
    """The text 'seed:purpose:key' used for keyed draws."""
    return F.concat(F.lit(f"{seed}:{purpose}:"), _c(key).cast("string"))


def scale_score(col, lo: float = 0.0, hi: float = 10.0) -> Column:
    """Map a rating on [lo, hi] to [-1, 1]: (s - mid) / half-range, not clamped."""
    mid = (lo + hi) / 2.0
    half = (hi - lo) / 2.0
    return (_c(col) - F.lit(mid)) / F.lit(half)


def unscale_score(col, lo: float = 0.0, hi: float = 10.0, digits: int = 2) -> Column:
    """Inverse of :func:`scale_score`, rounded half away from zero."""
    mid = (lo + hi) / 2.0
    half = (hi - lo) / 2.0
    return F.round(_c(col) * F.lit(half) + F.lit(mid), digits)


def rating_bucket_index(col) -> Column:
    """Right-closed rating bucket: (-1, 1] is 0, (1, 2] is 1, ..., (9, 10] is 9; null outside."""
    c = _c(col)
    inside = is_valid_number(c) & (c > -1.0) & (c <= 10.0)
    return F.when(inside, F.greatest(F.ceil(c) - 1, F.lit(0)).cast("int"))


def rating_band(col, edges) -> Column:
    """Index of the right-closed band between two of the ascending ``edges`` that holds a score:
    with edges -1, 3 and 7, (-1, 3] is 0 and (3, 7] is 1. Null outside all bands."""
    c = _c(col)
    if len(edges) < 2 or list(edges) != sorted(set(edges)):
        raise ValueError("bands need at least two ascending edges")
    band = F.when(c <= edges[0], F.lit(None).cast("int"))
    for i, edge in enumerate(edges[1:]):
        band = band.when(c <= edge, F.lit(i))
    return band


def rating_bucket_label(index_col) -> Column:
    """Label 'i-(i+1)' of a bucket index."""
    i = _c(index_col)
    return F.when(i.isNotNull(), F.concat(i.cast("string"), F.lit("-"), (i + 1).cast("string")))


def class_balanced_weight(count_col, beta: float = 0.99) -> Column:
    """Effective-number class weight (1 - beta) / (1 - beta^n)."""
    n = _c(count_col)
    return F.lit(1.0 - beta) / (F.lit(1.0) - F.pow(F.lit(beta), n.cast("double")))


def let(value, fn) -> Column:
    """Evaluate ``value`` once per row and pass it to ``fn`` as a bound variable.

    Catalyst may inline a column computed by an earlier ``withColumn`` into every use, and a
    use inside an array lambda runs once per element; binding the value as the lambda variable
    of a one-element ``transform`` evaluates it once.
    """
    return F.get(F.transform(F.array(_c(value)), fn), 0)


def log_sum_exp(values) -> Column:
    """log(sum(exp(v))) of an array in one pass (running maximum, rescaled running sum).

    A NaN element makes the result NaN.
    """
    neg_inf = F.lit(float("-inf"))

    def step(acc, v):
        v = v.cast("double")
        m = F.greatest(acc["m"], v)
        s = F.when(m == neg_inf, F.lit(0.0)).otherwise(acc["s"] * F.exp(acc["m"] - m) + F.exp(v - m))
        return F.struct(m.alias("m"), s.alias("s"))
    acc = F.aggregate(_c(values), F.struct(neg_inf.alias("m"), F.lit(0.0).alias("s")), step)
    return let(acc, lambda p: F.log(p["s"]) + p["m"])
