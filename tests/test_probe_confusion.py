"""Per-fold confusion counts of the leave-one-fold-out probe."""

import pytest
from pyspark.sql import functions as F

from sonicframe.plans import probes


def test_confusion_counts_cover_each_held_out_fold(spark, sf0001):
    got = probes.probe_confusion_by_fold(spark, sf0001).collect()
    assert got
    rows = probes.labelled_clips(spark, sf0001, "us8k", probes.DEFAULT_CONFIG).filter(F.col("fold").isNotNull())
    per_fold = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    vocab = {r["class_id"] for r in spark.read.parquet(f"{sf0001}/class_vocab.parquet")
             .filter(F.col("task") == "us8k").collect()}
    totals = {}
    for r in got:
        assert r["repeat"] == 1
        assert r["class_id"] in vocab and r["predicted_class_id"] in vocab
        assert r["n"] >= 1
        totals[r["fold"]] = totals.get(r["fold"], 0) + r["n"]
    assert totals == per_fold
    keys = [(r["fold"], r["class_id"], r["predicted_class_id"]) for r in got]
    assert len(keys) == len(set(keys))


def test_confusion_diagonal_matches_fold_accuracy(spark, sf0001):
    conf = probes.probe_confusion_by_fold(spark, sf0001).collect()
    acc = {(r["fold"], r["repeat"]): (r["n"], r["accuracy"])
           for r in probes.cross_validate_probe(spark, sf0001, repeats=1).collect() if r["fold"] is not None}
    for (fold, rep), (n, accuracy) in acc.items():
        cells = [r for r in conf if r["fold"] == fold and r["repeat"] == rep]
        hits = sum(r["n"] for r in cells if r["class_id"] == r["predicted_class_id"])
        # Both fit the same probe with the same seed; allow one clip for floating-point order.
        assert hits / n == pytest.approx(accuracy, abs=1.0 / n + 1e-12)
