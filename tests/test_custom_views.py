"""Augmentation chains with functions of the user, and mixing of labelled clips."""

import numpy as np
import pytest

from sonicframe.plans import augment
from sonicframe.sources.tables import read_table


def _frames(rows):
    return {(r.clip_id, r.view): np.array(r.frames, np.float32) for r in rows.collect()}


def test_default_views_are_centred_and_repeat(spark, sf0001):
    shapes = {r.clip_id: (len(r.frames), 16) for r in read_table(spark, sf0001, "spectrograms").collect() if r.frames}
    got = _frames(augment.custom_training_views(spark, sf0001))
    again = _frames(augment.custom_training_views(spark, sf0001))
    assert got and {v for _, v in got} == {1, 2}
    for key, frames in got.items():
        assert frames.shape == shapes[key[0]] and abs(frames.mean(dtype=float)) < 1e-4
        assert np.array_equal(frames, again[key])


def test_user_functions_stand_anywhere(spark, sf0001):
    clips = {r.clip_id: np.array(r.frames, np.float32) for r in read_table(spark, sf0001, "spectrograms").collect() if r.frames and len({len(f) for f in r.frames}) == 1}
    got = _frames(augment.custom_training_views(spark, sf0001, 1, steps=(lambda m: m[::2] * 2,)))
    assert got and all(np.array_equal(frames, clips[c][::2] * 2, equal_nan=True) for (c, _), frames in got.items())
    mixed = _frames(augment.custom_training_views(spark, sf0001, 1, steps=(augment.centred, np.negative, "resize_crop", np.abs)))
    assert mixed and all((frames[np.isfinite(frames)] >= 0).all() and frames.shape == clips[c].shape for (c, _), frames in mixed.items())


def test_mixup_covers_all_labelled_tasks(spark, sf001):
    rows = augment.mixup(spark, sf001).select("task", "clip_id", "partner_id", "lam", "target").collect()
    plain = {(r.task, r.clip_id): np.array(r.target) for r in augment.mixup(spark, sf001, alpha=0).select("task", "clip_id", "target").collect()}
    assert {"us8k", "esc50", "as20k"} <= {r.task for r in rows} and len(rows) == len(plain)
    for r in rows:
        want = r.lam * plain[r.task, r.clip_id] + (1 - r.lam) * plain[r.task, r.partner_id]
        assert r.target == pytest.approx(want) and set(plain[r.task, r.clip_id]) <= {0.0, 1.0}
