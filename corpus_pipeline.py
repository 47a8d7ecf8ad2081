"""Clean a corpus of documents and turn it into SentencePiece ids.

Each stage gets the rows that the one before it kept, decides about all of them, and is written as
Parquet before the next one starts, so a failure costs one stage. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonicframe.llm.decontaminate import keep_uncontaminated
from sonicframe.llm.jaccard import keep_one_of_each
from sonicframe.llm.jobs import default_model
from sonicframe.llm.pieces import load_pieces, tokenized
from sonicframe.llm.quality import keep_good
from sonicframe.llm.shared import table, written
from sonicframe.llm.toxicity import keep_clean


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that rank as good."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are not toxic."""
    return keep_clean(docs, table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no sizeable part of a benchmark."""
    return keep_uncontaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each remaining document."""
    return tokenized(docs, load_pieces(spark, default_model()))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
