"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sonicframe.llm import decontaminate, divergence, jaccard, language, licenses, pieces, pivots, quality, toxicity, warc, webtext
from sonicframe.llm.shared import table


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark phrases of 13 words in every document."""
    return decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return pivots.near_vectors(table(spark, folder, "embeddings"))


def tokenize_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document. The model is ``model_file``, or piece_bpe_32k.model in
    the folder that the environment variable TOKENIZER_DIR names."""
    return pieces.tokenized(table(spark, folder, "documents"), pieces.load_pieces(spark, model_file or default_model()))


def default_model() -> str:
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under an n-gram model of the corpus."""
    return language.score_texts(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """WARC records of every page, written and read back."""
    return warc.archive_pages(table(spark, folder, "pages"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 85% alike."""
    return jaccard.near_copies(table(spark, folder, "documents"), size=4, percent=85)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return webtext.main_texts(table(spark, folder, "pages"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary departs from others of its language, and by which terms."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases, tags, names and notices in every document."""
    return licenses.license_labels(table(spark, folder, "documents"))
