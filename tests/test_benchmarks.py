"""Joint linear fits against plain NumPy, and the quality of the classifiers built on them."""

import os
from collections import defaultdict

import numpy as np
import pytest

from sonicframe.operators import joint
from sonicframe.operators.manifests import FOLD_TASKS
from sonicframe.plans import benchmarks, probes


def _discriminant(x, y, tests):
    """Classes by the textbook formula on standardised vectors."""
    mean, std = x.mean(0), x.std(0)
    x, tests = (x - mean) / std, (tests - mean) / std
    classes = np.unique(y)
    means = np.array([x[y == c].mean(0) for c in classes])
    within = x - means[np.searchsorted(classes, y)]
    inverse = np.linalg.inv(within.T @ within / len(x) + joint.RIDGE * np.eye(x.shape[1]))
    scores = tests @ inverse @ means.T - np.einsum("cd,de,ce->c", means, inverse, means) / 2 + np.log([np.mean(y == c) for c in classes])
    return classes[scores.argmax(1)]


def test_joint_fit_equals_separate_fits(spark):
    # Made-up vectors of three classes in four parts.
    draw = np.random.default_rng(5)
    y = draw.integers(0, 3, 200) * 7
    x = draw.normal(size=(200, 4)) * [1, 5, 0.1, 2] + y[:, None] * 0.1 + 3
    part = draw.integers(0, 4, 200)
    rows = spark.createDataFrame([(str(p), v.tolist(), [int(c)]) for p, v, c in zip(part, x, y)], "unit string, embedding array<double>, classes array<int>").repartition(5)
    sums = joint.gather(rows)
    models = {p: joint.fit(joint.added(s for q, s in sums.items() if q != p)) for p in sums if p != "3"}
    got = {r.unit: r for r in joint.accuracies(rows, models).collect()}
    for p in range(3):
        want = _discriminant(x[part != p], y[part != p], x[part == p]) == y[part == p]
        assert got[str(p)].n == len(want) and got[str(p)].accuracy == pytest.approx(want.mean())
    assert got["3"].accuracy is None


def test_odd_rows_of_a_joint_fit(spark):
    # Made-up rows: a constant dimension, a clip without classes, a class without clips.
    schema = "unit string, embedding array<double>, classes array<int>"
    rows = spark.createDataFrame([("a", [1.0, 0.3], [1]), ("a", [2.0, 0.3], [1, 2]), ("a", [5.0, 0.3], []), ("a", [1.5, 0.3], [2])], schema)
    model = joint.fit(joint.gather(rows)["a"], exclusive=False, classes=[1, 2, 9])
    got = joint.scores(rows, {"a": model}).collect()
    assert len(got) == 12 and np.isfinite([r.score for r in got]).all()
    assert {r.score for r in got if r.class_id == 9} == {0.0}
    assert sorted(r.class_id for r in got if r.label) == [1, 1, 2, 2]
    assert joint.gather(rows.limit(0)) == {} and joint.added([]) is None


def _average_precision(score, label):
    order = np.argsort(-score, kind="stable")
    hits = label[order]
    return (np.cumsum(hits) / np.arange(1, len(hits) + 1))[hits > 0].mean()


def test_encoders_reach_the_nearest_class_mean(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    got = {(r.config_id, r.task): r for r in benchmarks.encoder_benchmark(spark, base).collect()}
    config = probes.DEFAULT_CONFIG
    clips = defaultdict(list)
    vectors = {r.clip_id: np.array(r.embedding, float) for r in spark.read.parquet(os.path.join(base, "clip_vectors.parquet")).filter(f"config_id = '{config}'").collect()
                               if r.embedding and len(r.embedding) == 32 and np.isfinite(r.embedding).all() and np.any(r.embedding)}
    for r in benchmarks.benchmark_clips(spark, base).collect():
        if r.clip_id in vectors:
            clips[r.task].append((r.part, r.classes, vectors[r.clip_id]))
    for task, rows in clips.items():
        part, x = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
        scores = []
        for tested in sorted(set(part)) if task in FOLD_TASKS else ["test"]:
            learn, test = (part != tested if task in FOLD_TASKS else part == "train"), part == tested
            z = (x - x[learn].mean(0)) / x[learn].std(0)
            has = np.array([[c in r[1] for r in rows] for c in sorted({c for r in rows for c in r[1]})])
            means = np.array([z[learn & h].mean(0) if (learn & h).any() else np.full(32, 1e6 * (task != "as20k")) for h in has])
            if task == "as20k":
                cosine = z[test] @ means.T / np.maximum(np.linalg.norm(z[test], axis=1)[:, None] * np.linalg.norm(means, axis=1), 1e-12)
                scores += [_average_precision(cosine[:, k], h[test]) for k, h in enumerate(has) if 0 < h[test].sum() < test.sum()]
            else:
                nearest = ((z[test][:, None] - means) ** 2).sum(2).argmin(1)
                scores.append(has[nearest, np.flatnonzero(test)].mean())
        assert got[config, task].score >= np.mean(scores) - 0.02, task
        assert got[config, task].n_test == (len(rows) if task in FOLD_TASKS else (part == "test").sum())
    own = [r for (c, t), r in got.items() if c == config and t != "average"]
    assert len(own) == 5 and got[config, "average"].score == pytest.approx(np.mean([r.score for r in own]))


def test_hidden_layer_keeps_up_with_the_linear_probe(spark, sf001):
    got = benchmarks.hidden_probe_eval(spark, sf001, hidden=(20,)).collect()
    assert len(got) == len({r.fold for r in got}) > 1
    assert np.average([r.hidden_accuracy for r in got]) >= np.average([r.linear_accuracy for r in got]) - 0.1
