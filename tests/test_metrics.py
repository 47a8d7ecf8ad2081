"""Agreement metrics, ranks and losses against brute-force definitions on small built rows.

The block decomposition is forced with tiny block sizes so that the multi-block paths (cut
points, per-block windows, block offsets, the four Kendall parts) are exercised as well.
"""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sonicframe.operators import ranking
from sonicframe.operators.agreement import agreement_by_group, concordance
from sonicframe.operators.losses import clipped_mse, pairwise_margin_loss
from sonicframe.operators.ranking import average_rank, ordered_position


def brute_kendall(x, y):
    n = len(x)
    c = sum(np.sign(x[i] - x[j]) * np.sign(y[i] - y[j]) for i, j in itertools.combinations(range(n), 2))
    n0 = n * (n - 1) / 2
    tx = sum(v * (v - 1) / 2 for v in np.unique(x, return_counts=True)[1])
    ty = sum(v * (v - 1) / 2 for v in np.unique(y, return_counts=True)[1])
    d = math.sqrt((n0 - tx) * (n0 - ty))
    return 0.0 if d == 0 else c / d


def avg_ranks(v):
    order = np.argsort(v, kind="stable")
    r = np.empty(len(v))
    r[order] = np.arange(1, len(v) + 1)
    out = np.empty(len(v))
    for val in np.unique(v):
        m = v == val
        out[m] = r[m].mean()
    return out


def brute_metrics(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    rx, ry = avg_ranks(x), avg_ranks(y)

    def corr(a, b):
        sa, sb = a.std(), b.std()
        return 0.0 if sa == 0 or sb == 0 else float(((a - a.mean()) * (b - b.mean())).mean() / (sa * sb))
    return corr(rx, ry), corr(x, y), brute_kendall(x, y), float(((x - y) ** 2).mean())


def test_concordance_matches_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(20):
        n = int(rng.integers(2, 60))
        x = rng.integers(0, 6, n).astype(float)
        y = rng.integers(0, 6, n).astype(float)
        w = np.ones(n, dtype=np.int64)
        expect = sum(np.sign(x[i] - x[j]) * np.sign(y[i] - y[j]) for i, j in itertools.combinations(range(n), 2))
        assert concordance(x, y, w) == expect


@pytest.mark.parametrize("block", [3, 1000])
def test_grouped_agreement_matches_brute_force(spark, block):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(3):
        n = [40, 2, 25][g]
        xs = np.round(rng.normal(5, 2, n), 1)
        ys = np.round(xs + rng.normal(0, 2, n), 0)
        rows += [(g, float(a), float(b)) for a, b in zip(xs, ys)]
    rows += [(3, 1.0, 2.0)]  # a group with a single pair gets null metrics
    rows += [(4, 2.0, 1.0), (4, 2.0, 3.0), (4, 2.0, 5.0)]  # constant x: correlations are 0
    df = spark.createDataFrame(rows, "g int, x double, y double").repartition(5)
    got = {r["g"]: r for r in agreement_by_group(df, "x", "y", ["g"], max_per_block=block).collect()}
    for g in (0, 1, 2, 4):
        xs = [r[1] for r in rows if r[0] == g]
        ys = [r[2] for r in rows if r[0] == g]
        srcc, lcc, ktau, mse = brute_metrics(xs, ys)
        assert got[g]["n"] == len(xs)
        assert got[g]["srcc"] == pytest.approx(srcc, abs=1e-9)
        assert got[g]["lcc"] == pytest.approx(lcc, abs=1e-9)
        assert got[g]["ktau"] == pytest.approx(ktau, abs=1e-9)
        assert got[g]["mse"] == pytest.approx(mse, abs=1e-9)
    assert got[3]["n"] == 1 and got[3]["srcc"] is None and got[3]["ktau"] is None


def test_rank_metrics_survive_increasing_transforms(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = x + rng.normal(size=200)
    base = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    moved = base.select(F.exp("x").alias("x"), (F.col("y") * 3 + 1).alias("y"))
    a = agreement_by_group(base, "x", "y", max_per_block=17).first()
    b = agreement_by_group(moved, "x", "y", max_per_block=17).first()
    assert a["srcc"] == pytest.approx(b["srcc"], abs=1e-12)
    assert a["ktau"] == pytest.approx(b["ktau"], abs=1e-12)


def test_average_rank_known_answer_and_blocks(spark):
    df = spark.createDataFrame([(1, 30.0), (2, 10.0), (3, 20.0), (4, 20.0)], "id int, v double")
    got = {r["id"]: r["rank_avg"] for r in average_rank(df, "v").collect()}
    assert got == {1: 4.0, 2: 1.0, 3: 2.5, 4: 2.5}
    rng = np.random.default_rng(5)
    vals = rng.integers(0, 50, 500).astype(float)
    big = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id int, v double")
    ranked = {r["id"]: r["rank_avg"] for r in average_rank(big, "v", max_per_block=7).collect()}
    expect = avg_ranks(vals)
    assert all(ranked[i] == pytest.approx(expect[i]) for i in range(len(vals)))


def test_ordered_position_is_a_permutation_across_blocks(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000).repartition(7)
    pos = ordered_position(df, [], ["k", "id"], "k", "p", max_per_block=37)
    rows = sorted((r["k"], r["p"]) for r in pos.collect())
    assert [p for _, p in rows] == list(range(1, 1001))


def test_clipped_mse_known_answer(spark):
    rows = [(0, 0.5 - 0.0, 0.498747), (0, 0.0 - 0.1, 0.250627), (0, -0.4 - 0.4, 0.250627)]
    df = spark.createDataFrame(rows, "b_id int, e double, w double")
    r = clipped_mse(df, "e", "w", ["b_id"], 0.25).first()
    assert r["unweighted"] == pytest.approx(0.296667, abs=1e-6)
    assert r["weighted"] == pytest.approx(0.285088, abs=1e-6)
    assert r["compat"] == pytest.approx(0.098889, abs=1e-6)


def test_margin_loss_known_answer_and_brute_force(spark):
    rows = [(0, 0.5, 0.498747), (0, -0.1, 0.250627), (0, -0.8, 0.250627), (1, 0.3, 1.0)]
    r = {x["g"]: x for x in pairwise_margin_loss(
        spark.createDataFrame(rows, "g int, e double, w double"), "e", "w", ["g"], 0.1).collect()}
    assert r[0]["unweighted"] == pytest.approx(0.255556, abs=1e-6)
    assert r[0]["weighted"] == pytest.approx(0.083491, abs=1e-6)
    assert r[1]["unweighted"] == 0.0
    rng = np.random.default_rng(11)
    e = np.round(rng.normal(0, 0.5, 30), 2)
    w = rng.random(30)
    w = w / w.sum()
    df = spark.createDataFrame([(0, float(a), float(b)) for a, b in zip(e, w)], "g int, e double, w double")
    got = pairwise_margin_loss(df, "e", "w", ["g"], 0.1).first()
    b = len(e)
    u = sum(max(0.0, abs(e[i] - e[j]) - 0.1) for i in range(b) for j in range(b) if i != j) / (2 * b * b)
    wt = sum(math.sqrt(w[i] * w[j]) * max(0.0, abs(e[i] - e[j]) - 0.1)
             for i in range(b) for j in range(b) if i != j) / (2 * b * b)
    assert got["unweighted"] == pytest.approx(u, abs=1e-9)
    assert got["weighted"] == pytest.approx(wt, abs=1e-9)


def test_flagship_does_not_change_with_partitioning(spark, sf001):
    from sonicframe.plans.rating import rating_agreement_by_run
    a = {r["run_id"]: r for r in rating_agreement_by_run(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["run_id"]: r for r in rating_agreement_by_run(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.keys() == b.keys()
    for k in a:
        for m in ("srcc", "lcc", "ktau", "mse"):
            assert a[k][m] == pytest.approx(b[k][m], abs=1e-12)


def test_rows_with_arrays_are_numbered_in_small_blocks(spark, monkeypatch):
    cuts, bounds = [], ranking.block_bounds
    monkeypatch.setattr(ranking, "block_bounds", lambda *a: cuts.append(bounds(*a)["k"]) or {"k": cuts[-1]})
    rows = spark.range(0, 10_000, 1, 4).select((F.col("id") * 7 % 10_000).alias("k"), F.array(F.lit(1.0)).alias("frames"))
    got = ordered_position(rows, [], ["k"], "k", "p")
    assert got.filter("p <> k + 1").count() == 0 and got.count() == 10_000
    assert len(cuts[0]) == 2  # three blocks
