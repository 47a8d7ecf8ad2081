"""Rating experiments: train a model on clip and caption embeddings, and score prediction files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.functions.columns import base_name, is_valid_number, strip_slash, strip_ws
from sonicframe.functions.vectors import usable_vector
from sonicframe.operators.agreement import agreement_by_group, agreement_report
from sonicframe.operators.ranking import average_rank
from sonicframe.plans.corpus import manifest
from sonicframe.plans.rating import ingest_rated_pairs
from sonicframe.session import checkpointer, scratch_path, ship_package
from sonicframe.sources.media import read_manifest
from sonicframe.sources.tables import read_unique

DEFAULT_CONFIG = "cfg-1f0e77c2"
SPLITS = ("train", "valid", "test")
_DIM = 32
#: Columns of the expanded pair that a model may use: the cosine alone, with its square and the
#: products of both vectors, or all of them with the vectors themselves. Column 0 is constant.
_COLUMNS = {"cosine": 2, "products": 3 + _DIM, "vectors": 3 + 3 * _DIM}
SETTINGS = tuple((name, ridge) for name in _COLUMNS for ridge in (1e-4, 1e-2, 1.0))


def expand(clips: np.ndarray, captions: np.ndarray) -> np.ndarray:
    """What the rating model sees of each pair of embeddings: their cosine, its square, the
    element-wise products and both vectors, all at unit length."""
    a = clips / np.linalg.norm(clips, axis=1, keepdims=True)
    b = captions / np.linalg.norm(captions, axis=1, keepdims=True)
    cosine = (a * b).sum(1, keepdims=True)
    return np.hstack([np.ones_like(cosine), cosine, cosine * cosine, a * b, a, b])


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, _DIM)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The products of all features and the rating with each other, summed over a task's pairs."""
    width = _COLUMNS["vectors"] + 1
    total = np.zeros((width, width))
    for batch in batches:
        rows = np.column_stack([expand(_matrix(batch, "clip"), _matrix(batch, "caption")), batch.column("average_score").to_numpy()])
        total += rows.T @ rows
    yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["products"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((_COLUMNS["vectors"] + 1) ** 2)
    for batch in batches:
        total += batch.column("products").flatten().to_numpy().reshape(batch.num_rows, -1).sum(0)
    yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["products"])


def solve(products: np.ndarray, columns: int, ridge: float) -> np.ndarray:
    """Coefficients of the ridge regression on the first ``columns`` features. The penalty counts in
    standard deviations of a feature, and the constant has none."""
    n = max(products[0, 0], 1.0)
    inner, target = products[:columns, :columns], products[:columns, -1]
    spread = np.maximum(np.diag(inner) / n - (inner[0] / n) ** 2, 0)
    return np.linalg.lstsq(inner + np.diag(ridge * n * spread), target, rcond=None)[0]


def fit_settings(pairs: DataFrame, settings=SETTINGS) -> np.ndarray:
    """Fit all ``settings`` to ``pairs`` (clip, caption, average_score) in one pass. The sums of the
    tasks have a fixed size and meet in two steps. Returns one row of coefficients per setting;
    without pairs they are 0."""
    sums = pairs.select("clip", "caption", "average_score").mapInArrow(_products, "products array<double>")
    sums = sums.repartition(16).mapInArrow(_added, "products array<double>").collect()
    width = _COLUMNS["vectors"] + 1
    products = sum(np.array(row[0]) for row in sums).reshape(width, width)
    models = np.zeros((len(settings), width - 1))
    for model, (name, ridge) in zip(models, settings):
        model[:_COLUMNS[name]] = solve(products, _COLUMNS[name], ridge)
    return models


def predict(pairs: DataFrame, models: np.ndarray) -> DataFrame:
    """Add ``predictions``, one for each row of coefficients, to ``pairs`` with ``clip`` and
    ``caption``, which are dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = expand(_matrix(batch, "clip"), _matrix(batch, "caption")) @ models.T
            offsets = pa.array(np.arange(len(scores) + 1) * len(models), pa.int32())
            kept = batch.drop_columns(["clip", "caption"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.ListArray.from_arrays(offsets, pa.array(scores.ravel()))], [*kept.schema.names, "predictions"])

    rest = pairs.drop("clip", "caption")
    return pairs.mapInArrow(run, rest.withColumn("predictions", F.array(F.lit(0.0))).schema)


def embedded_pairs(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """Clean rated pairs of the three splits with ``clip`` and ``caption``, their embeddings. Both are
    null unless both can be used. A clip name that several clips share means the smallest clip_id."""
    vector = lambda name: F.when(usable_vector("embedding", _DIM), F.col("embedding")).alias(name)
    pairs = ingest_rated_pairs(spark, base_dir).filter(F.col("split").isin(*SPLITS)).select("pair_id", "wav_file_name", "split", "average_score")
    captions = read_unique(spark, base_dir, "rated_text_vectors", ["pair_id", "config_id", "embedding"]).filter(F.col("config_id") == config)
    clips = (manifest(spark, base_dir).filter(F.col("task") == "rated")
             .groupBy(strip_ws(base_name("file_name")).alias("wav_file_name")).agg(F.min("clip_id").alias("clip_id")))
    vectors = read_unique(spark, base_dir, "clip_vectors", ["clip_id", "config_id", "embedding"]).filter(F.col("config_id") == config)
    joined = (pairs.join(captions.select("pair_id", vector("caption")), "pair_id", "left")
              .join(clips.join(vectors.select("clip_id", vector("clip")), "clip_id").drop("clip_id"), "wav_file_name", "left"))
    both = F.col("clip").isNotNull() & F.col("caption").isNotNull()
    return joined.withColumns({name: F.when(both, F.col(name)) for name in ("clip", "caption")})


def rating_experiment(spark: SparkSession, base_dir: str, out_dir: str | None = None, config: str = DEFAULT_CONFIG) -> DataFrame:
    """Train a rating model on embeddings of clips and captions and report how well it agrees with
    human ratings, per split.

    All ridge regressions of ``SETTINGS`` are fitted to the train pairs from one pass; the one whose
    predictions rank the valid pairs best (by SRCC, the first at a tie) is kept. Test pairs influence
    neither. Writes the model, the test predictions and the report to the new folder ``out_dir``.

    Returns split, n (pairs with both embeddings), missing (the others), srcc, lcc, ktau and mse of
    predictions on the 0-10 scale; metrics are null for fewer than two pairs.
    """
    ship_package(spark)
    out_dir, materialize = out_dir or scratch_path(spark, "rating-experiment"), checkpointer(spark)
    pairs = materialize(embedded_pairs(spark, base_dir, config))
    usable = pairs.filter(F.col("clip").isNotNull())
    models = fit_settings(usable.filter(F.col("split") == "train"))

    tried = materialize(predict(usable.filter(F.col("split") == "valid"), models)
                        .select("average_score", F.posexplode("predictions").alias("setting", "prediction")))
    ranked = average_rank(tried, "prediction", ["setting"]).select("setting", "average_score", F.col("rank_avg").alias("own"))
    ranked = average_rank(ranked, "average_score", ["setting"])
    srcc = dict(ranked.groupBy("setting").agg(F.corr("own", "rank_avg")).collect())
    best = max(range(len(models)), key=lambda i: (srcc.get(i) if srcc.get(i) is not None else -2.0, -i))
    name, ridge = SETTINGS[best]
    spark.createDataFrame([(name, ridge, srcc.get(best), models[best].tolist())], "features string, ridge double, valid_srcc double, coefficients array<double>").write.parquet(f"{out_dir}/model")

    scored = materialize(predict(usable, models[best:best + 1]).withColumn("prediction", F.col("predictions")[0]).drop("predictions"))
    scored.filter(F.col("split") == "test").select("pair_id", "wav_file_name", "prediction").write.parquet(f"{out_dir}/test_predictions")
    counts = pairs.groupBy("split").agg(F.count("clip").alias("n"), F.count_if(F.col("clip").isNull()).alias("missing"))
    metrics = agreement_by_group(scored.select("split", "prediction", "average_score"), "prediction", "average_score", ["split"], materialize=materialize)
    report = counts.join(metrics.drop("n"), "split", "left").select("split", "n", "missing", "srcc", "lcc", "ktau", "mse")
    report.coalesce(1).write.parquet(f"{out_dir}/report")
    return spark.read.schema(report.schema).parquet(f"{out_dir}/report")


def evaluate_prediction_file(spark: SparkSession, predictions: str, ratings: str, out_dir: str | None = None) -> DataFrame:
    """Agreement of a prediction file with a rating list, both CSV files with a header line.

    Reads wav_file_name with pred_score and with average_score, by column name. Every prediction for
    a clip meets every rating of that clip; a leading '/' of the name doesn't count. Matches with an
    empty or NaN score are dropped, and fewer than two left are an error. Returns the rows SRCC, LCC,
    KTAU, MSE and N (metric, value) and writes them as CSV to the new folder ``out_dir``.

    The matches are never listed. Each side becomes the count of every different score of a clip, and
    the counts of two scores multiply, so a clip with very many rows on both sides costs no more than
    its different scores.
    """
    ship_package(spark)

    def counted(path: str, score: str, name: str, times: str) -> DataFrame:
        rows = read_manifest(spark, path, f"wav_file_name string, {score} double")
        return (rows.select(strip_slash("wav_file_name").alias("clip"), F.col(score).alias(name)).filter(is_valid_number(name))
                .groupBy("clip", name).agg(F.count("*").alias(times)))

    matched = counted(predictions, "pred_score", "x", "n_x").join(counted(ratings, "average_score", "y", "n_y"), "clip")
    cells = matched.groupBy("x", "y").agg(F.sum(F.col("n_x") * F.col("n_y")).alias("w"))
    report = checkpointer(spark)(agreement_report(cells, materialize=checkpointer(spark)).coalesce(1))
    report.write.option("header", True).csv(out_dir or scratch_path(spark, "prediction-report"))
    return report
