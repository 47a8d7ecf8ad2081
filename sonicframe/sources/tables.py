"""Declared schemas of the corpus tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so column names and types are fixed
by the schema here rather than inferred, and Parquet column pruning and predicate pushdown
apply to whatever the job selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_VEC = T.ArrayType(T.FloatType())

SCHEMAS: dict[str, T.StructType] = {
    "class_vocab": T.StructType([
        T.StructField("class_id", T.IntegerType()),
        T.StructField("task", T.StringType()),
        T.StructField("mid", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("prompt", T.StringType()),
    ]),
    "clip_manifest": T.StructType([
        T.StructField("clip_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("speaker", T.StringType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("added_at", _TS),
    ]),
    "rated_pairs": T.StructType([
        T.StructField("pair_id", T.LongType()),
        T.StructField("wav_file_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("average_score", T.DoubleType()),
        T.StructField("n_raters", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("rated_at", _TS),
    ]),
    "pair_predictions": T.StructType([
        T.StructField("pred_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("wav_file_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("pred_score", T.DoubleType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("scored_at", _TS),
    ]),
    "clip_captions": T.StructType([
        T.StructField("caption_id", T.LongType()),
        T.StructField("ytid", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("caption_no", T.IntegerType()),
        T.StructField("caption", T.StringType()),
        T.StructField("split", T.StringType()),
    ]),
    "clip_vectors": T.StructType([
        T.StructField("clip_id", T.LongType()),
        T.StructField("config_id", T.StringType()),
        T.StructField("embedding", _VEC),
        T.StructField("computed_at", _TS),
    ]),
    "caption_vectors": T.StructType([
        T.StructField("caption_id", T.LongType()),
        T.StructField("clip_id", T.LongType()),
        T.StructField("config_id", T.StringType()),
        T.StructField("embedding", _VEC),
    ]),
    "prompt_vectors": T.StructType([
        T.StructField("class_id", T.LongType()),
        T.StructField("config_id", T.StringType()),
        T.StructField("embedding", _VEC),
    ]),
    "rated_text_vectors": T.StructType([
        T.StructField("pair_id", T.LongType()),
        T.StructField("config_id", T.StringType()),
        T.StructField("embedding", _VEC),
    ]),
    "waveforms": T.StructType([
        T.StructField("clip_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("samples", _VEC),
        T.StructField("decode_error", T.StringType()),
    ]),
    "spectrograms": T.StructType([
        T.StructField("clip_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("frames", T.ArrayType(_VEC)),
    ]),
    "score_ledger": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("representation", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("report", T.StringType()),
        T.StructField("weight_file", T.StringType()),
        T.StructField("logged_at", _TS),
    ]),
    "retrieval_ledger": T.StructType(
        [T.StructField(c, T.StringType()) for c in ("model", "task", "weight")]
        + [T.StructField(f"{d}_{m}", T.DoubleType())
           for d in ("a2t", "t2a") for m in ("r1", "r5", "r10", "map10")]
        + [T.StructField("logged_at", _TS)]
    ),
    "train_history": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", _TS),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one corpus table from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


# Key columns under which rows of a table are exact copies of one another.
COPY_KEYS: dict[str, list[str]] = {
    "clip_manifest": ["clip_id"],
    "rated_pairs": ["pair_id"],
    "pair_predictions": ["pred_id"],
    "clip_captions": ["caption_id"],
    "clip_vectors": ["clip_id", "config_id"],
    "caption_vectors": ["caption_id"],
    "rated_text_vectors": ["pair_id"],
    "prompt_vectors": ["class_id", "config_id"],
}


def read_unique(spark: SparkSession, base_dir: str, name: str, columns: list[str]) -> DataFrame:
    """``columns`` of a table with repeated copies removed.

    Rows that share their key (``COPY_KEYS``) are exact copies, so a whole-row ``distinct`` over
    selected columns that include the key equals de-duplicating on the key. Selecting first
    prunes the scan to those columns; grouping on them (rather than taking ``first`` of every
    other column) keeps filters placed afterwards pushable below the shuffle into the Parquet
    reader, and the partial hash aggregate drops copies before they are shuffled.
    """
    missing = [k for k in COPY_KEYS[name] if k not in columns]
    if missing:
        raise ValueError(f"{name}: de-duplication needs the key columns {missing}")
    return read_table(spark, base_dir, name).select(*columns).distinct()
