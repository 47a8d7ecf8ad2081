"""Operators that attach bounded per-dimension or per-class parameters to every row, checked
against NumPy on small tables built here (with a constant dimension and a tie)."""

import math

import numpy as np
import pytest

from sonicframe.operators import probes as pb
from sonicframe.operators import splits as sp
from sonicframe.operators import vectors as vo


def test_standardize_matches_numpy(spark):
    vecs = [[1.0, 5.0, 2.0], [3.0, 5.0, -1.0], [2.0, 5.0, 4.0], [6.0, 5.0, 0.5]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vecs)], "id long, embedding array<double>")
    fit = df.filter("id < 3")
    got = {r["id"]: r["embedding"] for r in vo.standardize(df, vo.dimension_stats(fit)).collect()}
    m = np.array(vecs[:3])
    mean, std = m.mean(axis=0), m.std(axis=0)
    for i, v in enumerate(vecs):
        want = [(x - mu) if s == 0 else (x - mu) / s for x, mu, s in zip(v, mean, std)]
        assert got[i] == pytest.approx(want, abs=1e-12)


def test_nearest_mean_accuracy_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    train = [(int(c), [float(x) for x in rng.normal(c * 2.0, 1.0, 4)]) for c in range(3) for _ in range(6)]
    test = [(100 + i, int(c), [float(x) for x in rng.normal(c * 2.0, 1.5, 4)]) for i, c in enumerate([0, 1, 2] * 5)]
    tr = spark.createDataFrame([(float(c), v) for c, v in train], "label double, features_arr array<double>")
    te = spark.createDataFrame([(k, float(c), v) for k, c, v in test],
                               "clip_id long, label double, features_arr array<double>")
    got = pb.nearest_mean_accuracy(tr, te).first()["ncm_accuracy"]
    means = {c: np.mean([v for cc, v in train if cc == c], axis=0) for c in range(3)}
    hits = [min(means, key=lambda c: (float(((np.array(v) - means[c]) ** 2).sum()), c)) == c for _, c, v in test]
    assert got == pytest.approx(sum(hits) / len(hits))


def test_binary_scores_match_numpy(spark):
    class Model:
        def __init__(self, w, b):
            self.coefficients = type("V", (), {"toArray": lambda _self: np.array(w)})()
            self.intercept = b

    models = {3: Model([0.5, -1.0], 0.1), 8: Model([0.0, 2.0], -0.3)}
    rows = spark.createDataFrame([(1, [3], [1.0, 2.0]), (2, [], [-0.5, 0.25]), (3, [3, 8], [0.0, 0.0])],
                                 "clip_id long, labels array<int>, features_arr array<double>")
    got = {(r["clip_id"], r["class_id"]): (r["score"], r["label"]) for r in pb.binary_scores(models, rows).collect()}
    assert len(got) == 6
    for cid, labels, x in [(1, [3], [1.0, 2.0]), (2, [], [-0.5, 0.25]), (3, [3, 8], [0.0, 0.0])]:
        for c, m in models.items():
            z = float(np.dot(m.coefficients.toArray(), x) + m.intercept)
            assert got[(cid, c)][0] == pytest.approx(1.0 / (1.0 + math.exp(-z)))
            assert got[(cid, c)][1] == int(c in labels)


def test_group_split_keeps_groups_whole_with_floored_quotas(spark):
    rows = spark.createDataFrame([(i, f"s{i % 20}") for i in range(200)], "clip_id long, speaker string")
    out = sp.group_split(rows, "speaker", 42).collect()
    assert len(out) == 200
    split_of = {}
    for r in out:
        assert split_of.setdefault(r["speaker"], r["split"]) == r["split"]
    counts = {s: list(split_of.values()).count(s) for s in ("train", "valid", "test")}
    assert counts == {"train": 14, "valid": 3, "test": 3}


def test_balanced_batches_visit_every_class_once_per_round(spark):
    members = spark.createDataFrame([(i, i % 3 if i < 9 else 2) for i in range(14)], "clip_id long, class_id int")
    out = sorted(sp.balanced_batches(members, "class_id", 4, 3).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in out] == list(range(12))
    for start in range(0, 12, 3):
        assert sorted(r["class_id"] for r in out[start:start + 3]) == [0, 1, 2]


def test_epoch_batches_cover_every_key_once_per_epoch(spark):
    rows = spark.createDataFrame([(i,) for i in range(25)], "pair_id long")
    out = sp.epoch_batches(rows, size=4, epochs=3, tail="keep").collect()
    for e in range(3):
        keys = [r["pair_id"] for r in out if r["epoch"] == e]
        assert sorted(keys) == list(range(25))


def test_standardising_without_statistics_gives_no_rows(spark):
    from sonicframe.operators import vectors

    rows = spark.createDataFrame([(1, [1.0, 2.0])], "clip_id long, embedding array<double>")
    assert vectors.standardize(rows, vectors.dimension_stats(rows.limit(0))).count() == 0
    assert vectors.standardize(rows, vectors.dimension_stats(rows)).count() == 1
