"""Rating experiments: the model against direct regression and its quality bars, and prediction
files against matches that are listed one by one."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sonicframe.functions.vectors import cosine
from sonicframe.operators.agreement import agreement_by_group
from sonicframe.plans import experiments


def _new(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-experiment-", dir="/tmp"), name)


def test_settings_equal_direct_regression(spark):
    draw = np.random.default_rng(3)
    clips, captions, rating = draw.normal(size=(300, 32)), draw.normal(size=(300, 32)), draw.uniform(0, 10, 300)
    pairs = spark.createDataFrame([(a.tolist(), b.tolist(), float(y)) for a, b, y in zip(clips, captions, rating)],
                                  "clip array<float>, caption array<float>, average_score double").repartition(5)
    models = experiments.fit_settings(pairs)
    x = experiments.expand(clips.astype(np.float32).astype(float), captions.astype(np.float32).astype(float))
    for (name, ridge), model in zip(experiments.SETTINGS, models):
        used = x[:, :{"cosine": 2, "products": 35, "vectors": 99}[name]]
        # The penalty as further rows: sqrt(ridge * n) standard deviations of each feature, with target 0.
        rows = np.vstack([used, np.diag(np.sqrt(ridge * len(used)) * used.std(0))])
        want = used @ np.linalg.lstsq(rows, np.append(rating, np.zeros(used.shape[1])), rcond=None)[0]
        assert np.allclose(x @ model, want, atol=1e-5)
    got = experiments.predict(pairs.withColumn("other", F.lit("x")), models).first()
    assert len(got.predictions) == len(models) and got.other == "x"


def test_test_ratings_change_no_prediction(spark, sf0001):
    folder = _new("tables")
    os.mkdir(folder)
    for name in os.listdir(sf0001):
        if name != "rated_pairs.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
    rated = spark.read.parquet(f"{sf0001}/rated_pairs.parquet")
    is_test = (F.col("split") == "test") & F.col("average_score").between(0, 10)
    rated.withColumn("average_score", F.when(is_test, 10 - F.col("average_score")).otherwise(F.col("average_score"))).write.parquet(f"{folder}/rated_pairs.parquet")
    found = []
    for tables in (sf0001, folder):
        out = _new("out")
        report = {row.split: row for row in experiments.rating_experiment(spark, tables, out).collect()}
        predictions = {row.pair_id: row.prediction for row in spark.read.parquet(f"{out}/test_predictions").collect()}
        found.append((report, predictions))
    (before, a), (after, b) = found
    assert a.keys() == b.keys() and np.allclose([a[k] for k in a], [b[k] for k in a], atol=1e-6)
    assert before["test"].mse != after["test"].mse and before["valid"].n == after["valid"].n


def test_model_beats_cosine_and_mean(spark, data_root):
    folder = f"{data_root}/sf0.1"
    test = {row.split: row for row in experiments.rating_experiment(spark, folder).collect()}["test"]
    pairs = experiments.embedded_pairs(spark, folder).filter("clip is not null").cache()
    mean = pairs.filter("split = 'train'").agg(F.avg("average_score")).first()[0]
    pairs = pairs.filter("split = 'test'")
    plain = agreement_by_group(pairs.select(cosine("clip", "caption").alias("c"), "average_score"), "c", "average_score").first()
    assert test.n == pairs.count() >= 500
    assert test.srcc >= plain.srcc - 0.02
    assert test.mse < pairs.agg(F.avg((F.col("average_score") - mean) ** 2)).first()[0]


def _write(path, text):
    with open(path, "w", newline="") as out:
        out.write(text)
    return path


def test_prediction_file_equals_listed_matches(spark):
    # Made-up files: columns in another order, captions with commas, quotes and line breaks.
    predictions = _write(_new("p.csv"), "note,pred_score,wav_file_name\n" + "".join(
        f'"a ""b"", c",{s},{w}\n' for w, s in [("/a.wav", 1.5), ("a.wav", 2.5), ("a.wav", 2.5), ("b.wav", 11), ("c.wav", ""), ("c.wav", "NaN"), ("d.wav", 3), ("B.wav", 9)]))
    ratings = _write(_new("r.csv"), "text,average_score,split,wav_file_name\n" + "".join(
        f'" rain,\nwind é ""x"" ",{s},train,{w}\n' for w, s in [("a.wav", 2), ("a.wav", 2), ("//a.wav", 7), ("b.wav", 0.5), ("b.wav", ""), ("c.wav", 3), ("e.wav", 1)]))
    got = {row.metric: row.value for row in experiments.evaluate_prediction_file(spark, predictions, ratings).collect()}
    x = pd.Series([1.5, 2.5, 2.5] * 3 + [11.0])
    y = pd.Series([2.0] * 6 + [7.0] * 3 + [0.5])
    signs = [np.sign(np.subtract.outer(v.to_numpy(), v.to_numpy())) for v in (x, y)]
    assert got["N"] == 10
    assert got["MSE"] == pytest.approx(((x - y) ** 2).mean())
    assert got["LCC"] == pytest.approx(x.corr(y))
    assert got["SRCC"] == pytest.approx(x.rank().corr(y.rank()))
    assert got["KTAU"] == pytest.approx((signs[0] * signs[1]).sum() / np.sqrt((signs[0] ** 2).sum() * (signs[1] ** 2).sum()))


def test_prediction_file_errors(spark):
    good = _write(_new("p.csv"), "wav_file_name,pred_score\na.wav,1\n")
    with pytest.raises(ValueError, match="average_score"):
        experiments.evaluate_prediction_file(spark, good, _write(_new("r.csv"), "wav_file_name,score\na.wav,1\n"))
    with pytest.raises(Exception, match="at least two"):
        experiments.evaluate_prediction_file(spark, good, _write(_new("r.csv"), "wav_file_name,average_score\na.wav,1\n")).collect()
