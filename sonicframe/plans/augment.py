"""Augmentation jobs over the spectrogram table, and augmented training views."""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.operators import augment as ag
from sonicframe.operators.manifests import SINGLE_LABEL_TASKS
from sonicframe.operators.util import union_all
from sonicframe.plans.corpus import manifest, matched_classes
from sonicframe.plans.probes import known_classes
from sonicframe.session import ship_package
from sonicframe.sources.tables import read_table

MULTI_LABEL_TASK = "as20k"


def _spectrograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "spectrograms").select("clip_id", "frames")


def background_mix(spark: SparkSession, base_dir: str, ratio: float = 0.2, memory: int = 2048,
                   seed: int = 42) -> DataFrame:
    """Each valid clip mixed with one of the previous unmixed clips in clip_id order."""
    clips = ag.band_clips(_spectrograms(spark, base_dir), 16, finite=True)
    return ag.background_mix(clips, ratio, memory, str(seed)).select("clip_id", "partner_id", "a", "frames")


def linear_fade(spark: SparkSession, base_dir: str, gain: float = 1.0, seed: int = 42) -> DataFrame:
    """A random linear gain ramp over time added to every rectangular clip."""
    clips = ag.rectangular_clips(_spectrograms(spark, base_dir))
    return ag.linear_fade(clips, gain, str(seed))


def mask_bands(spark: SparkSession, base_dir: str, freq: int = 8, time: int = 8, seed: int = 42) -> DataFrame:
    """One random frequency band range and one random time range zeroed per clip."""
    clips = ag.band_clips(_spectrograms(spark, base_dir), 16, finite=False)
    return ag.mask_bands(clips, freq, time, str(seed))


def noise_mix(spark: SparkSession, base_dir: str, ratio: float = 0.3, seed: int = 42) -> DataFrame:
    """Gaussian noise mixed into every rectangular clip in the log-exp domain."""
    clips = ag.rectangular_clips(_spectrograms(spark, base_dir))
    return ag.noise_mix(clips, ratio, str(seed)).select("clip_id", "lam", "frames")


def resize_crop(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Random resized crop of every rectangular clip, back to its own shape."""
    ship_package(spark)
    clips = ag.rectangular_clips(_spectrograms(spark, base_dir))
    return ag.resize_crop(clips, 1.5, (0.6, 1.5), str(seed)).select(
        "clip_id", F.col("ci").alias("crop_band"), F.col("cj").alias("crop_frame"),
        F.col("ch").alias("crop_bands"), F.col("cw").alias("crop_frames"), "frames")


def mixup(spark: SparkSession, base_dir: str, tasks: tuple[str, ...] = (*SINGLE_LABEL_TASKS, MULTI_LABEL_TASK),
          alpha: float = 0.2, batch_size: int = 32, seed: int = 42) -> DataFrame:
    """Frames and targets of the labelled clips of ``tasks``, mixed with a partner in their batch, with
    Beta-distributed weights. Batches hold clips of one task. A target has one value for each class of
    the task, in class_id order: 1 for those of the clip before mixing, else 0."""
    ship_package(spark)
    m, vocab = manifest(spark, base_dir), read_table(spark, base_dir, "class_vocab")
    labelled = matched_classes(m, vocab, [t for t in tasks if t != MULTI_LABEL_TASK]).select("clip_id", "task", F.array("class_id").alias("_own"))
    if MULTI_LABEL_TASK in tasks:
        several = known_classes(m, vocab, MULTI_LABEL_TASK)
        labelled = labelled.unionByName(several.select("clip_id", F.lit(MULTI_LABEL_TASK).alias("task"), F.col("classes").alias("_own")))
    classes = vocab.groupBy("task").agg(F.array_sort(F.collect_set("class_id")).alias("_classes"))
    clips = ag.band_clips(_spectrograms(spark, base_dir), 16, finite=True).join(labelled, "clip_id").join(classes, "task")
    rows = clips.withColumn("target", F.transform("_classes", lambda c: F.array_contains("_own", c).cast("double")))
    return ag.mixup(rows.select("task", "clip_id", "frames", "target"), alpha, batch_size, str(seed), ["task"])


#: Steps that a chain of augmentations can name; each takes the clips and a seed.
_STEPS = {
    "background_mix": lambda df, s: ag.background_mix(df, 0.2, 2048, s).select("clip_id", "frames"),
    "linear_fade": lambda df, s: ag.linear_fade(df, 1.0, s).select("clip_id", "frames"),
    "mask_bands": lambda df, s: ag.mask_bands(df, 8, 8, s).select("clip_id", "frames"),
    "noise_mix": lambda df, s: ag.noise_mix(df, 0.3, s).select("clip_id", "frames"),
    "resize_crop": lambda df, s: ag.resize_crop(df, 1.5, (0.6, 1.5), s).select("clip_id", "frames"),
}


def augment_views(spark: SparkSession, base_dir: str, views: int = 2, seed: int = 42,
                  steps: tuple[str, ...] = ("background_mix", "linear_fade")) -> DataFrame:
    """``views`` reproducible augmented copies of every accepted training clip.

    View v runs the steps in order with seed '<seed>:v<v>'; mixing partners come from the
    training clips only.
    """
    train = manifest(spark, base_dir).filter(F.col("split") == "train").select("clip_id")
    clips = _spectrograms(spark, base_dir).join(train, "clip_id", "left_semi")
    if "background_mix" in steps:
        clips = ag.band_clips(clips, 16, finite=True)
    clips = ag.rectangular_clips(clips)
    out = None
    for v in range(1, views + 1):
        view = clips
        for name in steps:
            view = _STEPS[name](view, f"{seed}:v{v}")
        view = view.select("clip_id", F.lit(v).alias("view"), "frames")
        out = view if out is None else out.unionByName(view)
    return out


def centred(frames: np.ndarray) -> np.ndarray:
    """Frames less the mean over all their cells."""
    return frames - frames.mean(dtype=float)


def custom_training_views(spark: SparkSession, base_dir: str, views: int = 2, seed: int = 42,
                          steps: tuple[str | Callable[[np.ndarray], np.ndarray], ...] = ("background_mix", "mask_bands", centred)) -> DataFrame:
    """``views`` augmented copies of the training clips, made by a chain that mixes built-in steps (by
    name) with functions of the user.

    A function takes the frames of one clip (time by bands) and returns new ones; neighbouring functions
    share one pass. It has to be deterministic for reruns to give the same views. The background mix
    is linear here. Clips that a named step doesn't accept, or whose frames differ in length, have no views."""
    ship_package(spark)
    named = _STEPS | {"background_mix": lambda df, s: ag.background_mix(df, 0.2, 2048, s, linear=True).select("clip_id", "frames")}
    train = manifest(spark, base_dir).filter(F.col("split") == "train").select("clip_id")
    clips = ag.rectangular_clips(_spectrograms(spark, base_dir).join(train, "clip_id", "left_semi"))
    if "background_mix" in steps or "mask_bands" in steps:
        clips = ag.band_clips(clips, 16, finite="background_mix" in steps)

    def view(number: int) -> DataFrame:
        out = clips
        for own, group in groupby(steps, callable):
            if own:
                out = ag.apply_functions(out, list(group))
            else:
                for name in group:
                    out = named[name](out, f"{seed}:v{number}")
        return out.select("clip_id", F.lit(number).alias("view"), "frames")

    return union_all([view(v) for v in range(1, views + 1)])
