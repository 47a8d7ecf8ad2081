"""Vector normalisations, decibels and clip moments against NumPy on small built rows."""

import math

import numpy as np
import pytest

from sonicframe.operators.features import clip_moments, decibels
from sonicframe.operators.losses import softmax_cross_entropy
from sonicframe.operators.vectors import vector_normalizations


def test_vector_normalizations_match_numpy(spark):
    rows = [(1, [1.0, 2.0, -3.0]), (2, [0.0, 0.0, 0.0]), (3, [1.0, float("nan"), 2.0]), (4, None)]
    got = {r["id"]: r for r in vector_normalizations(
        spark.createDataFrame(rows, "id int, embedding array<float>")).collect()}
    x = np.array([1.0, 2.0, -3.0])
    assert np.allclose(got[1]["l2"], x / np.linalg.norm(x))
    assert np.allclose(got[1]["softmax"], np.exp(x) / np.exp(x).sum())
    assert np.allclose(got[1]["log_softmax"], x - np.log(np.exp(x).sum()))
    assert np.allclose(got[1]["sigmoid"], 1 / (1 + np.exp(-x)))
    assert got[2]["l2"] == [0.0, 0.0, 0.0]
    assert all(math.isnan(v) for v in got[3]["l2"] + got[3]["softmax"])
    assert math.isnan(got[3]["tanh"][1]) and not math.isnan(got[3]["tanh"][0])
    assert got[4]["l2"] is None and got[4]["sigmoid"] is None


def test_softmax_cross_entropy_matches_numpy(spark):
    z = np.array([0.3, -1.2, 2.0, 0.0])
    t = np.array([0.0, 0.0, 1.0, 0.0])
    df = spark.createDataFrame([([float(v) for v in z], [float(v) for v in t])], "z array<double>, t array<double>")
    got = df.select(softmax_cross_entropy("z", "t").alias("l")).first()["l"]
    lse = np.log(np.exp(z).sum())
    assert got == pytest.approx(-(t * (z - lse)).sum() / len(z))


def test_decibels_match_numpy(spark):
    frames = [[0.0, -30.0], [float("nan"), 1.0], [-5.0, 2.0]]
    df = spark.createDataFrame([(1, frames), (2, [])], "clip_id long, frames array<array<float>>")
    got = {r["clip_id"]: r for r in decibels(df).collect()}
    x = np.array(frames, dtype=np.float32).astype(float)
    db = 10 * np.log10(np.maximum(np.exp(x), 1e-10))
    db = np.where(np.isnan(db), db, np.maximum(db, np.nanmax(db) - 80))
    lo, hi = np.nanmin(db), np.nanmax(db)
    mm = 2 * (db - lo) / (hi - lo) - 1
    assert np.allclose(np.array(got[1]["db_frames"], float), db, equal_nan=True, atol=1e-4)
    assert np.allclose(np.array(got[1]["minmax_frames"], float), mm, equal_nan=True, atol=1e-5)
    assert got[2]["db_frames"] == [] and got[2]["minmax_frames"] == []


def test_clip_moments_skip_non_finite_cells(spark):
    frames = [[1.0, float("-inf")], [3.0, float("nan")], [5.0]]
    df = spark.createDataFrame([(1, frames), (2, [])], "clip_id long, frames array<array<float>>")
    got = {r["clip_id"]: r for r in clip_moments(df).collect()}
    assert got[1]["n"] == 3 and got[1]["mean"] == pytest.approx(3.0) and got[1]["m2"] == pytest.approx(8.0)
    assert got[2]["n"] == 0 and got[2]["mean"] is None
