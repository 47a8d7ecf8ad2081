"""The rating model: features of rated pairs, training with validation-SRCC selection and
resumable trials, batch inference to a prediction file, and encoder jobs for clips and
captions."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.functions.columns import base_name, is_valid_number, strip_slash, strip_ws, unscale_score
from sonicframe.functions.vectors import usable_vector
from sonicframe.operators import encoders as en
from sonicframe.operators.agreement import agreement_from_cells
from sonicframe.operators.signal import resample
from sonicframe.plans.corpus import manifest
from sonicframe.plans.features import _wide_rows, mono_clips
from sonicframe.plans.rating import training_rows
from sonicframe.session import checkpointer, scratch_path, ship_package
from sonicframe.sources.tables import read_table, read_unique

DEFAULT_CONFIG = "cfg-1f0e77c2"
TEXT_DIM = 32
REG_GRID = (0.0, 0.01, 0.1, 1.0)


def rated_clip_vectors(spark: SparkSession, base_dir: str, config: str = DEFAULT_CONFIG) -> DataFrame:
    """(k_wav, audio) per rated clip file name: the clip's cached embedding as doubles."""
    files = (manifest(spark, base_dir).filter(F.col("task") == "rated")
             .select("clip_id", strip_ws(base_name("file_name")).alias("k_wav")))
    vecs = (read_unique(spark, base_dir, "clip_vectors", ["clip_id", "config_id", "embedding"])
            .filter((F.col("config_id") == config) & usable_vector("embedding", 32))
            .select("clip_id", F.transform("embedding", lambda x: x.cast("double")).alias("audio")))
    return files.join(vecs, "clip_id").groupBy("k_wav").agg(F.min_by("audio", "clip_id").alias("audio"))


def pair_features(pairs: DataFrame, audio: DataFrame) -> DataFrame:
    """Features of (k_wav, k_text) pairs: clip embedding, hashed caption words, and their
    element-wise product (the interaction a linear model needs to judge fit)."""
    words = pairs.withColumn("_words", F.regexp_extract_all(F.lower("k_text"), F.lit(r"(\w+)"), 1))
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=TEXT_DIM).transform(words)
    tf = tf.withColumn("text", vector_to_array("_tf").cast("array<double>")).drop("_words", "_tf")
    t = tf.withColumn("text", F.transform("text", lambda v: F.log1p(v)))
    j = t.join(audio, "k_wav", "left")
    feats = F.concat("audio", "text", F.zip_with("audio", "text", lambda a, b: a * b))
    return j.withColumn("features", F.when(F.col("audio").isNotNull(), array_to_vector(feats)))


def _trial_split(spark: SparkSession, base_dir: str, audio: DataFrame):
    rows = training_rows(read_table(spark, base_dir, "rated_pairs")).filter(F.col("bucket").isNotNull())
    train = pair_features(rows.select(strip_slash("wav_file_name").alias("k_wav"), F.col("text").alias("k_text"),
                                      F.col("scaled_score").alias("label"), "cb_weight"), audio)
    raw = read_table(spark, base_dir, "rated_pairs").filter(is_valid_number("average_score"))
    split = F.lower(strip_ws("split"))
    valid = raw.filter(split.isin("valid", "validation", "val")).select(
        strip_slash("wav_file_name").alias("k_wav"), F.col("text").alias("k_text"), "average_score")
    return train.filter(F.col("features").isNotNull()), pair_features(valid, audio).filter(
        F.col("features").isNotNull())


def _valid_agreement(model, valid: DataFrame, materialize=None):
    pred = model.transform(valid).select(unscale_score("prediction").alias("x"), F.col("average_score").alias("y"))
    cells = pred.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))
    return agreement_from_cells(cells, [], materialize=materialize).first()


def train_rating_model(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                       grid=REG_GRID, config: str = DEFAULT_CONFIG) -> DataFrame:
    """Fit class-weighted linear rating regressors over ``grid`` and keep the one with the best
    validation SRCC.

    Every finished trial is appended to ``model_dir``/trials and a new best model is saved to
    ``model_dir``/best, so a stopped run restarts from the saved trials and best model and only
    fits the settings not yet tried. Returns the trial table with the chosen setting flagged.
    """
    ship_package(spark)
    model_dir = model_dir or scratch_path(spark, "rating-model")
    audio = rated_clip_vectors(spark, base_dir, config).cache()
    train, valid = _trial_split(spark, base_dir, audio)
    # Every trial reads both sets (the metrics several times), so both are written once.
    materialize = checkpointer(spark)
    train, valid = materialize(train), materialize(valid)
    trials_dir = f"{model_dir}/trials"
    try:
        done = {r["reg"]: r for r in spark.read.parquet(trials_dir).collect()}
    except Exception:
        done = {}
    best = max(done.values(), key=lambda r: (r["valid_srcc"], -r["reg"])) if done else None
    for reg in grid:
        if reg in done:
            continue
        model = LinearRegression(regParam=reg, weightCol="cb_weight", labelCol="label",
                                 featuresCol="features", maxIter=100).fit(train)
        m = _valid_agreement(model, valid, materialize)
        srcc = float(m["srcc"]) if m and m["srcc"] is not None else float("-inf")
        row = {"reg": float(reg), "valid_srcc": srcc, "valid_mse": float(m["mse"]) if m and m["mse"] is not None else None,
               "n_valid": int(m["n"]) if m else 0}
        if best is None or (srcc, -reg) > (best["valid_srcc"], -best["reg"]):
            model.write().overwrite().save(f"{model_dir}/best")
            best = row
        spark.createDataFrame([row], "reg double, valid_srcc double, valid_mse double, n_valid bigint") \
            .write.mode("append").parquet(trials_dir)
        done[reg] = row
    audio.unpersist()
    trials = spark.read.parquet(trials_dir)
    return trials.select("reg", "valid_srcc", "valid_mse", "n_valid",
                         (F.col("reg") == F.lit(best["reg"])).alias("chosen"))


def load_rating_model(model_dir: str) -> LinearRegressionModel:
    return LinearRegressionModel.load(f"{model_dir}/best")


def mean_embedding_scorer(features: DataFrame) -> DataFrame:
    """A fixed scorer on the scaled range: the mean of the clip embedding's values."""
    return features.withColumn("p", F.aggregate("audio", F.lit(0.0), lambda a, x: a + x) / F.size("audio"))


def model_scorer(model: LinearRegressionModel):
    """A scorer from a fitted rating model (prediction on the scaled range)."""
    def score(features: DataFrame) -> DataFrame:
        with_vec = features.filter(F.col("features").isNotNull())
        pred = model.transform(with_vec).select("k_wav", "k_text", F.col("prediction").alias("p"))
        return features.join(pred, ["k_wav", "k_text"], "left")
    return score


def predict_test_ratings(spark: SparkSession, base_dir: str, scorer=mean_embedding_scorer,
                         out_dir: str | None = None, config: str = DEFAULT_CONFIG) -> DataFrame:
    """Score every distinct test pair and write the headered prediction CSV (replacing earlier
    output). Pairs whose clip has no audio get a null score."""
    rated = read_table(spark, base_dir, "rated_pairs")
    test = (rated.filter(F.lower(strip_ws("split")) == "test")
            .select(strip_slash("wav_file_name").alias("k_wav"), F.col("text").alias("k_text")).distinct())
    feats = pair_features(test, rated_clip_vectors(spark, base_dir, config))
    scored = scorer(feats)
    out = scored.select(F.col("k_wav").alias("wav_file_name"), F.col("k_text").alias("text"),
                        F.when(F.col("audio").isNotNull(), unscale_score("p")).alias("pred_score"))
    out_dir = out_dir or scratch_path(spark, "test-predictions")
    out.write.mode("overwrite").option("header", True).csv(out_dir)
    return out


def embed_clips(spark: SparkSession, base_dir: str, encoder: en.EncoderFactory | None = None,
                pooling: str | None = "mean") -> DataFrame:
    """Embeddings of every manifest clip's mono waveform, brought to 16 kHz, by a user audio encoder."""
    _wide_rows(spark)
    encoder = encoder or en.ProjectedLogMel()
    clips = mono_clips(spark, base_dir).join(manifest(spark, base_dir).select("clip_id"), "clip_id", "left_semi")
    return en.embed_audio(resample(clips).select("clip_id", "samples"), encoder, pooling)


def embed_captions(spark: SparkSession, base_dir: str, encoder: en.EncoderFactory | None = None) -> DataFrame:
    """One embedding per caption by a user text encoder (each distinct text encoded once)."""
    ship_package(spark)
    caps = read_unique(spark, base_dir, "clip_captions", ["caption_id", "caption"])
    return en.embed_texts(caps, encoder or en.HashedWords(), "caption").select("caption_id", "embedding")


def tokenize_captions(spark: SparkSession, base_dir: str, batch_size: int = 32,
                      max_length: int | None = None) -> DataFrame:
    """Word-level token ids and attention masks of every caption, padded per batch."""
    caps = read_unique(spark, base_dir, "clip_captions", ["caption_id", "caption"])
    vocab = en.word_vocabulary(caps, "caption")
    return en.tokenize(caps, vocab, "caption_id", "caption", batch_size, max_length)


def stack_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two layers per clip, the log-mel frames and a half-rate summary of them, stacked per frame
    after aligning the frame rate and width, plus the first layer split back out."""
    spec = read_table(spark, base_dir, "spectrograms").select("clip_id", "frames")
    f = F.col("frames")
    ok = spec.filter((F.size(f) > 0) & F.forall(f, lambda fr: F.size(fr) == 16))
    layers = ok.select("clip_id", en.align_rate("frames", 2).alias("layer_0"),
                       F.transform(en.align_rate("frames", 2), lambda fr: F.slice(fr, 1, 8)).alias("layer_1"))
    stacked = en.stack_layers(layers, ["layer_0", "layer_1"], 16)
    return stacked.select("clip_id", F.size("stacked").alias("n_frames"), "stacked",
                          en.split_layers("stacked", 2, 16, 0).alias("layer_0"))
