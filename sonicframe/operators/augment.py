"""Reproducible augmentations of log-mel clips.

Every random parameter is a keyed draw u('seed:purpose:clip_id') computed as a column, so an
augmented copy depends only on the seed and the clip, never on partitioning, and rerunning a
job repeats it exactly. Cell arithmetic uses higher-order functions over the frame arrays;
only the bicubic resize of the resized crop needs NumPy (in ``mapInArrow``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicframe.functions.columns import EPS32, keyed_uniform, let
from sonicframe.operators.ranking import ordered_position
from sonicframe.operators.util import join_keys


def draw(seed, purpose: str, key: str = "clip_id") -> Column:
    """u(seed + ':' + purpose + ':' + key)."""
    return keyed_uniform(F.concat(F.lit(f"{seed}:{purpose}:"), F.col(key).cast("string")))


def _finite(x):
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def band_clips(df: DataFrame, bands: int = 16, finite: bool = True) -> DataFrame:
    """Clips with non-empty frames of exactly ``bands`` values (all finite when asked)."""
    f = F.col("frames")
    ok = f.isNotNull() & (F.size(f) > 0) & F.forall(f, lambda fr: F.size(fr) == bands)
    if finite:
        ok = ok & F.forall(F.flatten(f), _finite)
    return df.filter(ok)


def rectangular_clips(df: DataFrame) -> DataFrame:
    """Clips with non-empty frames of equal length."""
    f = F.col("frames")
    return df.filter(f.isNotNull() & (F.size(f) > 0)
                     & F.forall(f, lambda fr: F.size(fr) == F.size(F.element_at(f, 1))))


def background_mix(clips: DataFrame, ratio: float = 0.2, memory: int = 2048, seed="42",
                   linear: bool = False) -> DataFrame:
    """Mix each clip with one of the ``memory`` previous unmixed clips (clip_id order):
    log((1 - a) e^x + a e^z + eps), a = ratio u, partner p - 1 - floor(min(p, memory) u).
    A ``linear`` mix is (1 - a) x + a z.

    The partner is found by an equi-join on its position, so no clip meets more than one
    partner and nothing is gathered per group.
    """
    d = ordered_position(clips.select("clip_id", "frames"), [], ["clip_id"], "clip_id", "_p")
    d = d.withColumn("_p", F.col("_p") - 1)
    m = F.least(F.col("_p"), F.lit(memory))
    d = d.withColumn("_q", F.when(F.col("_p") >= 1,
                                  F.col("_p") - 1 - F.floor(m * draw(seed, "bg:z")).cast("long")))
    d = d.withColumn("a", F.when(F.col("_p") >= 1, F.lit(ratio) * draw(seed, "bg:a")))
    partners = d.select(F.col("_p").alias("_q"), F.col("clip_id").alias("partner_id"), F.col("frames").alias("_z"))
    j = d.join(partners, "_q", "left")
    z = F.col("_z")

    def cell(x, zz):
        x, zz = x.cast("double"), zz.cast("double")
        if linear:
            return ((F.lit(1.0) - F.col("a")) * x + F.col("a") * zz).cast("float")
        return F.log((F.lit(1.0) - F.col("a")) * F.exp(x) + F.col("a") * F.exp(zz) + F.lit(EPS32)).cast("float")

    mixed = F.transform("frames", lambda fr, t: F.zip_with(fr, F.element_at(z, (t % F.size(z)) + 1), cell))
    return j.select("clip_id", "partner_id", "a",
                    F.when(F.col("partner_id").isNull(), F.col("frames")).otherwise(mixed).alias("frames"))


def linear_fade(clips: DataFrame, gain: float = 1.0, seed="42") -> DataFrame:
    """Add g0 + (g1 - g0) t / (T - 1) to every cell of frame t, g0 and g1 uniform in ±gain."""
    d = clips.withColumn("g0", F.lit(gain) * (F.lit(2.0) * draw(seed, "fade:0") - 1.0)) \
        .withColumn("g1", F.lit(gain) * (F.lit(2.0) * draw(seed, "fade:1") - 1.0))
    n = F.size("frames")

    def fade(g):
        def ramp(t):
            return F.when(n == 1, g["g0"]).otherwise(g["g0"] + (g["g1"] - g["g0"]) * t / (n - 1))
        return F.transform("frames", lambda fr, t: let(ramp(t), lambda r: F.transform(
            fr, lambda x: (x.cast("double") + r).cast("float"))))
    faded = let(F.struct("g0", "g1"), fade)
    return d.select("clip_id", "g0", "g1", faded.alias("frames"))


def mask_bands(clips: DataFrame, freq: int = 8, time: int = 8, seed="42", bands: int = 16) -> DataFrame:
    """Zero one random band range and one random frame range of each clip."""
    n = F.size("frames")
    wf = F.least(F.floor(draw(seed, "mask:fw") * (freq + 1)), F.lit(bands)).cast("int")
    d = clips.withColumn("f_width", wf)
    d = d.withColumn("f_start", F.floor(draw(seed, "mask:fs") * (F.lit(bands) - F.col("f_width") + 1)).cast("int"))
    d = d.withColumn("t_width", F.least(F.floor(draw(seed, "mask:tw") * (time + 1)), n).cast("int"))
    d = d.withColumn("t_start", F.floor(draw(seed, "mask:ts") * (n - F.col("t_width") + 1)).cast("int"))
    zero = F.lit(0.0).cast("float")

    def mask(p):
        def in_t(t):
            return (t >= p["t_start"]) & (t < p["t_start"] + p["t_width"])

        def in_f(j):
            return (j >= p["f_start"]) & (j < p["f_start"] + p["f_width"])
        return F.transform("frames", lambda fr, t: F.transform(
            fr, lambda x, j: F.when(in_t(t) | in_f(j), zero).otherwise(x)))

    masked = let(F.struct("f_start", "f_width", "t_start", "t_width"), mask)
    return d.select("clip_id", "f_start", "f_width", "t_start", "t_width", masked.alias("frames"))


def _cell_normal(seed, key: str = "clip_id"):
    """A standard normal draw per (clip, frame, band) cell by Box-Muller on hashed uniforms."""
    def u(tag, t, j):
        h = F.xxhash64(F.lit(f"{seed}:noise:{tag}"), F.col(key), t, j)
        return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    return lambda t, j: F.sqrt(-2.0 * F.log(u("r", t, j))) * F.cos(2.0 * np.pi * u("a", t, j))


def noise_mix(clips: DataFrame, ratio: float = 0.3, seed="42") -> DataFrame:
    """log((1 - lam) e^x + e^z + eps) with z ~ N(0, lam) per cell and lam = ratio u."""
    d = clips.withColumn("lam", F.lit(ratio) * draw(seed, "noise:lam"))
    normal = _cell_normal(seed)
    mixed = let(F.col("lam"), lambda lam: F.transform("frames", lambda fr, t: F.transform(fr, lambda x, j: F.log(
        (F.lit(1.0) - lam) * F.exp(x.cast("double")) + F.exp(lam * normal(t, j))
        + F.lit(EPS32)).cast("float"))))
    return d.select("clip_id", "lam", mixed.alias("frames"))


# ---------------------------------------------------------------------------------------------
# Random resized crop
# ---------------------------------------------------------------------------------------------

def _cubic_weights(pos: np.ndarray, n_in: int, a: float = -0.75):
    """Indices (n_out, 4) and cubic-convolution weights for sample positions ``pos``."""
    base = np.floor(pos).astype(np.int64)
    frac = pos - base
    idx = base[:, None] + np.arange(-1, 3)[None, :]
    d = np.abs(frac[:, None] - np.arange(-1, 3)[None, :])
    w = np.where(d <= 1, (a + 2) * d ** 3 - (a + 3) * d ** 2 + 1,
                 np.where(d < 2, a * d ** 3 - 5 * a * d ** 2 + 8 * a * d - 4 * a, 0.0))
    return np.clip(idx, 0, n_in - 1), w


def bicubic_resize(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Separable bicubic resize with aligned corners (border samples replicated)."""
    h, w = img.shape
    ys = np.linspace(0, h - 1, out_h) if out_h > 1 else np.zeros(1)
    xs = np.linspace(0, w - 1, out_w) if out_w > 1 else np.zeros(1)
    iy, wy = _cubic_weights(ys, h)
    ix, wx = _cubic_weights(xs, w)
    rows = (img[iy] * wy[:, :, None]).sum(axis=1)
    return (rows[:, ix] * wx[None, :, :]).sum(axis=2)


def _resize_crop_batches(batches):
    for b in batches:
        fr = b.column("frames")
        params = {c: b.column(c).to_numpy(zero_copy_only=False) for c in ("ci", "cj", "ch", "cw", "tc", "off")}
        mats = []
        for r in range(b.num_rows):
            m = np.asarray(fr[r].as_py(), dtype=np.float64).T  # bands x time
            bands, t = m.shape
            canvas = np.zeros((bands, int(params["tc"][r])))
            off = int(params["off"][r])
            canvas[:, off:off + t] = m
            i, j, h, w = (int(params[c][r]) for c in ("ci", "cj", "ch", "cw"))
            crop = canvas[i:i + h, j:j + w]
            mats.append(bicubic_resize(crop, bands, t).T.astype(np.float32))
        from sonicframe.operators.signal import _nested_float_lists
        yield pa.RecordBatch.from_arrays([b.column("clip_id"), _nested_float_lists(mats)], names=["clip_id", "frames"])


def resize_crop(clips: DataFrame, canvas: float = 1.5, scale=(0.6, 1.5), seed="42") -> DataFrame:
    """Random resized crop: centre the clip on a zero canvas ``canvas`` times as long, crop a box
    scaled by uniform factors in ``scale`` per axis (clipped to the canvas) at a uniform offset,
    and resize it back to the clip's shape bicubically with aligned corners."""
    lo, hi = scale
    n_t = F.size("frames")
    n_f = F.size(F.element_at("frames", 1))
    d = clips.withColumn("tc", F.floor(n_t * F.lit(canvas)).cast("int"))
    d = d.withColumn("off", F.floor((F.col("tc") - n_t) / 2).cast("int"))
    sh = F.lit(lo) + F.lit(hi - lo) * draw(seed, "crop:fh")
    sw = F.lit(lo) + F.lit(hi - lo) * draw(seed, "crop:fw")
    d = d.withColumn("ch", F.least(F.greatest(F.floor(n_f * sh), F.lit(1)), n_f).cast("int"))
    d = d.withColumn("cw", F.least(F.greatest(F.floor(n_t * sw), F.lit(1)), F.col("tc")).cast("int"))
    d = d.withColumn("ci", F.floor(draw(seed, "crop:i") * (n_f - F.col("ch") + 1)).cast("int"))
    d = d.withColumn("cj", F.floor(draw(seed, "crop:j") * (F.col("tc") - F.col("cw") + 1)).cast("int"))
    params = d.select("clip_id", "ci", "cj", "ch", "cw", "tc", "off")
    out = d.select("clip_id", "frames", "ci", "cj", "ch", "cw", "tc", "off").mapInArrow(
        _resize_crop_batches, "clip_id long, frames array<array<float>>")
    return join_keys(out, params, ["clip_id"])


def apply_functions(clips: DataFrame, functions: list[Callable[[np.ndarray], np.ndarray]]) -> DataFrame:
    """Pass the frames of each clip (float32, time by bands) through ``functions``, one after the
    other, in a single Arrow pass. Each returns new frames of any shape. Clips need frames of equal length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sonicframe.operators.signal import _nested_float_lists
        for b in batches:
            mats = []
            for frames in b.column("frames"):
                m = frames.values.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(frames), -1)
                for function in functions:
                    m = np.asarray(function(m))
                mats.append(m)
            yield pa.RecordBatch.from_arrays([b.column("clip_id"), _nested_float_lists(mats)], names=["clip_id", "frames"])

    return clips.select("clip_id", "frames").mapInArrow(run, "clip_id long, frames array<array<float>>")


# ---------------------------------------------------------------------------------------------
# Mixup
# ---------------------------------------------------------------------------------------------

def beta_draws(alpha: float):
    """A pandas UDF giving one Beta(alpha, alpha) draw per integer seed."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def _beta(seeds: pd.Series) -> pd.Series:
        return pd.Series([float(np.random.default_rng(int(s) & 0x7FFFFFFFFFFFFFFF).beta(alpha, alpha))
                          for s in seeds])
    return _beta


def mixup(rows: DataFrame, alpha: float = 0.2, batch_size: int = 32, seed="42", by: list[str] | None = None) -> DataFrame:
    """Mix frames and targets of each clip with a partner from its batch.

    Batches are consecutive clips in clip_id order (within ``by``). Within a batch clips are
    ranked by a keyed draw and each takes the next clip of that ranking (cyclically) as its
    partner, a random permutation. lam ~ Beta(alpha, alpha) is drawn per clip from a key-seeded
    generator; alpha = 0 leaves every clip unchanged (lam = 1). The partner's frames repeat from
    its start or are cut to the clip's frame count.
    """
    by = list(by or [])
    d = ordered_position(rows.select(*by, "clip_id", "frames", "target"), by, ["clip_id"], "clip_id", "_p")
    d = d.withColumn("batch_id", ((F.col("_p") - 1) / batch_size).cast("int"))
    d = d.withColumn("_u", draw(seed, "mixup:perm"))
    from pyspark.sql import Window
    w = Window.partitionBy(*by, "batch_id").orderBy("_u", "clip_id")
    d = d.withColumn("_r", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(
        Window.partitionBy(*by, "batch_id")))
    d = d.withColumn("_pr", (F.col("_r") + 1) % F.col("_n"))
    partners = d.select(*by, "batch_id", F.col("_r").alias("_pr"), F.col("clip_id").alias("partner_id"),
                        F.col("frames").alias("_z"), F.col("target").alias("_zt"))
    j = join_keys(d, partners, by + ["batch_id", "_pr"])
    if alpha > 0:
        j = j.withColumn("lam", beta_draws(alpha)(F.xxhash64(F.lit(f"{seed}:mixup:lam"), F.col("clip_id"))))
    else:
        j = j.withColumn("lam", F.lit(1.0))
    lam = F.col("lam")
    z = F.col("_z")
    frames = F.transform("frames", lambda fr, t: F.zip_with(
        fr, F.element_at(z, (t % F.size(z)) + 1),
        lambda x, zz: (lam * x.cast("double") + (F.lit(1.0) - lam) * zz.cast("double")).cast("float")))
    target = F.zip_with("target", "_zt", lambda a, b: lam * a + (F.lit(1.0) - lam) * b)
    return j.select(*by, "clip_id", "batch_id", "partner_id", "lam", frames.alias("frames"), target.alias("target"))
