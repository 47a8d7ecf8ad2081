"""Quality and toxicity on made-up texts, and forward-backward against brute force."""

import itertools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sonicframe.llm.labelled import fit_logistic
from sonicframe.llm.quality import fit_ranking, keep_good, quality_scores
from sonicframe.llm.shared import table
from sonicframe.llm.toxicity import chain, keep_clean, toxicity_scores

DOCUMENTS = "doc_id long, text string, label string"
ODD = [(10**6, None, "x"), (10**6 + 1, "", "x"), (10**6 + 2, "word " * 60_000, "x"), (None, "a plain text", "x"), (3, "same id", "x")]


def accuracy(scores, labels, label):
    rows = scores.filter("held_out").join(labels, "doc_id").select("predicted", label).toPandas()
    return (rows["predicted"] == rows[label]).mean()


def test_quality_on_held_out_documents(spark, sf001):
    documents, labels = table(spark, sf001, "documents"), table(spark, sf001, "labels")
    scores = quality_scores(documents, labels)
    assert scores.count() == documents.count()
    assert scores.filter("score between 0 and 1").count() == documents.count()
    assert accuracy(scores, labels, "quality") > 0.95


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    assert accuracy(toxicity_scores(documents, labels), labels, "toxic") > 0.97


def test_odd_rows_get_a_score_each(spark, data_root):
    labels = table(spark, os.path.join(data_root, "sf0.01"), "labels").withColumn("text", F.lit("clash"))
    rows = table(spark, os.path.join(data_root, "odd"), "documents").select("doc_id", "text", F.lit("x").alias("label"))
    documents = rows.union(spark.createDataFrame(ODD, DOCUMENTS))
    for score in (quality_scores, toxicity_scores):
        got = score(documents, labels)
        assert got.filter("score between 0 and 1").count() == documents.count()
    for keep in (keep_good, keep_clean):
        assert keep(documents, labels).columns == documents.columns


def test_without_labels_or_documents(spark, sf001):
    labels = table(spark, sf001, "labels")
    none = labels.limit(0)
    documents = spark.createDataFrame(ODD, DOCUMENTS)
    assert quality_scores(documents, none).filter("predicted = 1").count() == len(ODD)
    assert toxicity_scores(documents, none).filter("predicted = 0").count() == len(ODD)
    assert quality_scores(documents.limit(0), labels).count() == toxicity_scores(documents.limit(0), labels).count() == 0


def test_toxic_spans_are_character_offsets(spark):
    texts = [(i, f"é words go here {'vilest ' if i % 3 == 0 else ''}and on {i}") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in texts], "doc_id long, toxic int")
    rows = toxicity_scores(spark.createDataFrame(texts, "doc_id long, text string"), labels).collect()
    found = {r.doc_id: [texts[r.doc_id][1][s.start:s.start + s.length] for s in r.spans] for r in rows}
    assert found == {i: ["vilest"] if i % 3 == 0 else [] for i, _ in texts}


def test_chain_gives_exact_marginals():
    draw = np.random.default_rng(1)
    evidence, rows, bond = draw.normal(size=9), np.array([0, 4, 4, 9]), 1.3
    forward = chain(evidence, rows, bond)
    backward = chain(evidence[::-1], 9 - rows[::-1], bond)[::-1]
    got = 1 / (1 + np.exp(-(forward + backward - evidence)))
    for a, b in ((0, 4), (4, 9)):
        total, toxic = 0.0, np.zeros(b - a)
        for states in itertools.product((0, 1), repeat=b - a):
            y = np.array(states)
            weight = np.exp(y @ evidence[a:b] + bond * (y[1:] * y[:-1]).sum())
            total, toxic = total + weight, toxic + weight * y
        np.testing.assert_allclose(got[a:b], toxic / total)


def test_chain_over_long_rows_equals_the_plain_recursion():
    draw = np.random.default_rng(2)
    evidence, bond = draw.normal(size=3000), -2.0
    odds, expected = 0.0, []
    for k, e in enumerate(evidence):
        odds = e + (np.log((1 + np.exp(odds + bond)) / (1 + np.exp(odds))) if k else 0)
        expected.append(odds)
    np.testing.assert_allclose(chain(evidence, np.array([0, 3000]), bond), expected, atol=1e-9)


def test_ranking_counts_every_preference(spark):
    draw = np.random.default_rng(3)
    good = np.arange(150) % 3 == 0
    x = draw.normal(size=(150, 10)) + good[:, None] * np.linspace(0, 0.8, 10)
    got = fit_ranking(spark.createDataFrame([(v.tolist(), bool(g)) for v, g in zip(x, good)], "x array<double>, good boolean"))
    pairs = (x[good][:, None] - x[~good]).reshape(-1, 10) / x.std(0)
    expected = fit_logistic(pairs, np.ones(len(pairs)), ridge=5e-5 * len(pairs)) / x.std(0)
    np.testing.assert_allclose(got.weights, expected, atol=0.01)
    assert abs(got.cut - np.quantile(x @ got.weights, 2 / 3, method="midpoint")) < 1e-3
