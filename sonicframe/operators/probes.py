"""Shallow probes on frozen embeddings with MLlib: standardisation, linear classifiers, per-class
sigmoid probes, and the nearest-class-mean baseline they are checked against.

Features are ``array<double>`` columns; they cross into MLlib's vector type only at the fit
(``array_to_vector``). Standardisation statistics are computed once per fit set as one
aggregate over (dimension) cells and broadcast back as a single row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.operators import vectors as vo
from sonicframe.operators.util import one_row

# Regularisation strengths tried on the validation split.
REG_GRID = (0.0, 0.001, 0.01, 0.1)


def standardized(rows: DataFrame, fit_rows: DataFrame, vec: str = "embedding") -> DataFrame:
    """(x - mean) / std per dimension with statistics of ``fit_rows`` (zero std: centred)."""
    stats = vo.dimension_stats(fit_rows.select(vec))
    return vo.standardize(rows, stats, vec, "features_arr")


# Fit rows per cached partition: large enough that each optimiser pass runs few tasks on small
# fit sets, small enough (about 50 MB of 32-dimensional doubles) to spread large ones.
FIT_ROWS_PER_PARTITION = 200_000


def sized_fit_set(rows: DataFrame, rows_per_partition: int = FIT_ROWS_PER_PARTITION) -> DataFrame:
    """``rows`` cached in partitions sized by their row count.

    Iterative optimisers run one job per iteration over the fit set, so a small fit set spread
    over many partitions spends its time scheduling tasks, and a large one in few partitions
    runs out of parallelism; counting first lets the partition count follow the data.
    """
    n = rows.count()
    parts = max(1, -(-n // rows_per_partition))
    return rows.repartition(parts).cache()


def _with_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features_arr"))


def fit_linear(train: DataFrame, n_classes: int, reg: float = 0.0, seed: int | None = None,
               max_iter: int = 200):
    """A multinomial linear classifier on (features_arr, label).

    With a seed, a softmax layer without hidden units (MLlib's perceptron) is fitted from a
    seeded random start, so repeats differ as they do for randomly initialised probes;
    without one, a regularised multinomial logistic regression.
    """
    t = _with_vectors(train)
    if seed is None:
        lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=max_iter,
                                featuresCol="features", labelCol="label", standardization=False)
        return lr.fit(t)
    dim = len(train.select("features_arr").first()["features_arr"])
    mlp = MultilayerPerceptronClassifier(layers=[dim, n_classes], seed=seed, maxIter=max_iter, solver="l-bfgs",
                                         featuresCol="features", labelCol="label")
    return mlp.fit(t)


def predict(model, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` (int class index) added."""
    out = model.transform(_with_vectors(rows))
    return out.withColumn("prediction", F.col("prediction").cast("int")).drop("features", "rawPrediction",
                                                                                "probability")


def accuracy_by(pred: DataFrame, by: list[str]) -> DataFrame:
    return pred.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                 F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def nearest_mean_accuracy(train: DataFrame, test: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Baseline: assign each test vector to the nearest training class mean (Euclidean).

    The class means of a group (classes x dimensions, bounded by the class vocabulary) are
    packed into one array per group; each test row scans that array, so no (row, class) pairs
    are materialised. Without grouping columns the packed means enter as a scalar subquery.
    """
    by = list(by or [])
    keyed = train.select(*by, "label", "features_arr").withColumn(
        "_k", F.to_json(F.struct(*[F.col(c) for c in by], F.col("label"))))
    means = vo.elementwise_mean(keyed.select("_k", "features_arr"), "_k", "features_arr")
    names = keyed.select("_k", *by, F.col("label").alias("_cls")).distinct()
    packed = (means.join(names, "_k")
              .groupBy(*by).agg(F.collect_list(F.struct("_cls", F.col("features_arr").alias("_mu"))).alias("_means")))
    if by:
        rows = test.select(*by, "label", "features_arr").join(packed, by)
        means_col = F.col("_means")
    else:
        rows = test.select("label", "features_arr", one_row(packed)["_means"].alias("_means"))
        means_col = F.col("_means")

    def d2(mu):
        return F.aggregate(F.zip_with("features_arr", mu, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                           lambda acc, v: acc + v)

    nearest = F.array_min(F.transform(means_col, lambda m: F.struct(d2(m["_mu"]).alias("_d"), m["_cls"].alias("_cls"))))
    return rows.groupBy(*by).agg(
        F.avg((nearest["_cls"] == F.col("label")).cast("double")).alias("ncm_accuracy"))


def fit_binary_probes(train: DataFrame, classes: list[int], reg: float = 0.0, threads: int = 8,
                      max_iter: int = 100) -> dict[int, object]:
    """One binary logistic regression per class on (features_arr, labels array<int>).

    The fits read the same cached training table and are submitted concurrently, so many small
    classes keep the cluster busy instead of queueing one fit at a time.
    """
    t = sized_fit_set(_with_vectors(train.select("features_arr", "labels")))

    def fit_one(c):
        lr = LogisticRegression(family="binomial", regParam=reg, maxIter=max_iter, featuresCol="features",
                                labelCol="_y", standardization=False)
        return c, lr.fit(t.withColumn("_y", F.array_contains("labels", c).cast("double")))

    with ThreadPoolExecutor(max_workers=threads) as pool:
        models = dict(pool.map(fit_one, classes))
    t.unpersist()
    return models


def binary_scores(models: dict[int, object], rows: DataFrame) -> DataFrame:
    """(clip_id, class_id, score, label): sigmoid(w . x + b) of every row under every class model.

    The coefficients (classes x dimensions, bounded by the class vocabulary) form one packed
    row that enters as a scalar subquery; every row scores all classes in a single narrow pass
    and emits one output row per class, the long form per-class ranking metrics read.
    """
    spark = rows.sparkSession
    coef = spark.createDataFrame(
        [([(int(c), [float(v) for v in m.coefficients.toArray()], float(m.intercept)) for c, m in models.items()],)],
        "_models array<struct<class_id:int, w:array<double>, b:double>>")

    def score(m):
        z = F.aggregate(F.zip_with("features_arr", m["w"], lambda a, b: a * b), m["b"], lambda acc, v: acc + v)
        return F.struct(m["class_id"].alias("class_id"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("score"),
                        F.array_contains("labels", m["class_id"]).cast("int").alias("label"))

    return (rows.select("clip_id", "labels", "features_arr", one_row(coef)["_models"].alias("_models"))
            .select("clip_id", F.inline(F.transform("_models", score))))
