"""Manifest builders and media ingestion jobs over corpus files.

Each job takes the locations of its files (and, where needed, the table of files that exist)
and returns the resulting manifest or media table. They are the dataset recipes of the
corpus: segment lists, keyed JSON per split, split membership lists, media folders, WAV and
``.npy`` files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonicframe.functions.columns import EPS32, base_name, strip_ws
from sonicframe.operators import manifests as mf
from sonicframe.operators import signal as sg
from sonicframe.operators.util import one_row
from sonicframe.session import scratch_path, ship_package
from sonicframe.sources import media


def segment_list_manifest(spark: SparkSession, segment_files: dict[str, str], files: DataFrame,
                          out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Manifest rows of listed segments whose clip file exists under the matching split.

    ``segment_files`` maps a split to its segment-list path; ``files`` holds the existing clip
    files as (ytid, split, file_name) (see :func:`source_id_files` for 'Y<ytid>_...' names).
    Returns (manifest, listed and missing counts per split), written to the new folders
    ``out_dir`` and ``out_dir``-missing and read back.
    """
    parts = [media.read_segments(spark, path).withColumn("split", F.lit(split))
             for split, path in segment_files.items()]
    segs = parts[0]
    for p in parts[1:]:
        segs = segs.unionByName(p)
    segs = segs.select(strip_ws("ytid").alias("ytid"), "split",
                       F.regexp_replace(strip_ws("positive_labels"), r"\s*,\s*", ",").alias("label"))
    existing = files.groupBy("ytid", "split").agg(F.max("file_name").alias("file_name"))
    joined = segs.join(existing, ["ytid", "split"], "left")
    missing = joined.groupBy("split").agg(F.count(F.lit(1)).cast("bigint").alias("listed"),
                                          F.count_if(F.col("file_name").isNull()).cast("bigint").alias("missing"))
    out_dir = out_dir or scratch_path(spark, "segment-manifest")
    joined.filter(F.col("file_name").isNotNull()).select("ytid", "file_name", "label", "split").write.parquet(out_dir)
    missing.write.parquet(f"{out_dir.rstrip('/')}-missing")
    return spark.read.parquet(out_dir), spark.read.parquet(f"{out_dir.rstrip('/')}-missing")


def source_id_files(files: DataFrame) -> DataFrame:
    """(ytid, split, file_name) of files named 'split/Y<ytid>_<start>.wav' at any depth."""
    seg = F.split(F.col("file_name"), "/")
    return (files.select("file_name")
            .withColumn("split", F.element_at(seg, -2))
            .withColumn("ytid", F.regexp_extract(base_name("file_name"), r"^Y(.{11})_", 1))
            .filter(F.col("ytid") != "")
            .select("ytid", "split", "file_name"))


def keyed_json_manifest(spark: SparkSession, json_files: dict[str, str]) -> DataFrame:
    """Rows of per-split JSON objects mapping a clip stem to {family, rate}."""
    parts = []
    for split, path in json_files.items():
        kv = media.read_keyed_json(spark, path, "struct<family: string, rate: int>")
        parts.append(kv.select(F.concat(F.lit(split + "/"), F.col("key"), F.lit(".wav")).alias("file_name"),
                               F.col("value.family").alias("label"), F.lit(split).alias("split")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_list_manifest(spark: SparkSession, files: DataFrame, lists: list[tuple[str, str]],
                        default: str | None = "train") -> DataFrame:
    """Split per manifest file from membership lists; later lists in ``lists`` win.

    ``lists`` is [(path, split), ...] in increasing rank; ``files`` has file_name and label.
    """
    members = None
    for rank, (path, split) in enumerate(lists):
        part = media.read_list(spark, path).select(F.col("line").alias("file_name"),
                                                   F.lit(rank).alias("_rank"), F.lit(split).alias("_split"))
        members = part if members is None else members.unionByName(part)
    best = members.groupBy("file_name").agg(F.max_by("_split", "_rank").alias("_split"))
    out = files.select("file_name", "label").join(best, "file_name", "left")
    return out.select("file_name", "label", F.coalesce(F.col("_split"), F.lit(default)).alias("split"))


def coded_list_manifest(spark: SparkSession, path: str, codes: dict[str, str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Manifest of a list whose lines hold a split code and a path, such as '1 speaker/clip.wav'.

    Returns file_name ('wav/' and the trimmed path), label (the first folder), split (what the code
    means in ``codes``; another code is an error) and label_id, which numbers the labels from 0 in the
    order in which they first appear in the file. Blank lines are dropped. Written to the new folder
    ``out_dir`` and read back.
    """
    codes = codes or {"1": "train", "2": "valid", "3": "test"}
    known = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])
    parts = F.split(strip_ws("value"), r"\s+", 2)
    lines = media.read_ordered_lines(spark, path).filter(strip_ws("value") != "").select("place", parts[0].alias("code"), F.get(parts, F.lit(1)).alias("clip"))
    split = F.coalesce(F.try_element_at(known, F.col("code")), F.raise_error(F.concat(F.lit("unknown split code "), F.col("code"))))
    rows = lines.select("place", F.concat(F.lit("wav/"), F.col("clip")).alias("file_name"), F.split("clip", "/")[0].alias("label"), split.alias("split"))
    # One row for each label.
    labels = rows.groupBy("label").agg(F.min("place").alias("first"))
    numbered = labels.select("label", (F.row_number().over(Window.orderBy("first")) - 1).alias("label_id"))
    out_dir = out_dir or scratch_path(spark, "coded-list")
    rows.join(numbered, "label").select("file_name", "label", "split", "label_id").write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def list_media(spark: SparkSession, root: str, suffix: str = ".wav") -> DataFrame:
    """Relative paths and sizes of the media files under ``root``."""
    return media.list_media(spark, root, suffix)


def ingest_wav_corpus(spark: SparkSession, root: str, out_dir: str | None = None,
                      on_error: str = "record") -> DataFrame:
    """Decode a WAV folder; decodable clips go to ``out_dir``/waveforms and failures to
    ``out_dir``/quarantine (path, error). Returns every file's row, as read back."""
    ship_package(spark)
    out_dir = out_dir or scratch_path(spark, "wav-ingest")
    decoded = media.load_wav(spark, root, on_error)
    decoded.write.parquet(f"{out_dir}/all")
    rows = spark.read.parquet(f"{out_dir}/all")
    rows.filter(F.col("error").isNull()).drop("error").write.parquet(f"{out_dir}/waveforms")
    rows.filter(F.col("error").isNotNull()).select("path", "error").write \
        .parquet(f"{out_dir}/quarantine")
    return rows.select("path", "sample_rate", "channels", "samples", "error")


def ingest_spectrogram_files(spark: SparkSession, root: str) -> DataFrame:
    """Spectrogram ``.npy`` files (bands x time) as time-first frames named by clip stem."""
    ship_package(spark)
    return media.load_npy(spark, root, bands_first=True)


def convert_corpus(spark: SparkSession, root: str, dest: str, rate: int = 16000,
                   write_wav_files: bool = True) -> DataFrame:
    """Mono, ``rate``-Hz copy of a WAV corpus under the same relative paths.

    Decoding, channel mean, resampling and encoding run in one pass per clip. The converted
    files are written under ``dest`` (overwriting the same paths on rerun). Each run also writes a
    Parquet index of its own (path, sample_rate, n_samples, size, error) in ``dest``/_index and returns
    it. A file that can't be decoded has a row with its error and no copy.
    """
    ship_package(spark)
    mono = media.load_wav(spark, root, "record").select(
        F.struct("path", "error").alias("file"), "sample_rate", sg.mono("samples", "channels", "mean").alias("samples"))
    out = sg.resample(mono, rate, key="file").select("file", "samples")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            clips = [s.values.to_numpy(zero_copy_only=False) if s.is_valid else None for s in b.column("samples")]
            yield pa.RecordBatch.from_arrays(
                [b.column("file"), pa.array([None if x is None else len(x) for x in clips], pa.int64()),
                 pa.array([None if x is None else media.encode_wav(x, rate, 1) for x in clips], pa.binary())],
                names=["file", "n_samples", "content"])

    encoded = out.mapInArrow(encode, "file struct<path:string,error:string>, n_samples long, content binary")
    index_dir = f"{dest.rstrip('/')}/_index/{uuid.uuid4().hex}"
    decoded = F.col("content").isNotNull()
    encoded.select("file.path", F.when(decoded, F.lit(rate)).alias("sample_rate"), "n_samples", "content", "file.error").write.parquet(index_dir)
    written = spark.read.parquet(index_dir)
    if write_wav_files:
        media.write_files(written.filter(decoded), dest)
    return written.select("path", "sample_rate", "n_samples", F.length("content").cast("bigint").alias("size"), "error")


def caption_rows_from_wide(wide: DataFrame, key: str = "ytid", n_columns: int = 5) -> DataFrame:
    """One row per non-null caption cell of a wide caption table (caption_1 ... caption_n)."""
    return mf.unpivot_captions(wide, key, [f"caption_{i}" for i in range(1, n_columns + 1)])


def union_split_manifests(parts: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Per-split manifests stacked by column name, tagged with their split."""
    return mf.union_splits(parts, columns)


_POOLED = "path string, seconds double, error string, n bigint, mean array<double>, top array<double>, squares double"


def _pool_wav(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each WAV file as mono log-mel frames at 16 kHz, pooled over time."""
    filters = sg.mel_filter_bank()

    def pooled(content: bytes) -> dict:
        rate, channels, samples = media.decode_wav(content)
        if not len(samples):
            return {"seconds": 0.0, "error": "no samples"}
        mono = samples.reshape(-1, channels).mean(1, dtype=float)
        x = sg.resample_signal(mono, rate, sg.SAMPLE_RATE)
        n, mean, top, squares = sg.pooled_log_mel(np.pad(x, (0, max(0, sg.N_FFT - len(x)))), filters)
        return {"seconds": len(mono) / rate, "n": n * len(mean), "mean": mean, "top": top, "squares": squares}

    for batch in batches:
        rows = []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            try:
                found = pooled(content.as_py() or b"")
            except Exception as problem:  # any damage to one file must not stop the others
                found = {"error": f"{type(problem).__name__}: {problem}"}
            rows.append({"path": path} | found)
        numbers = pa.list_(pa.float64())
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("path", pa.string()), ("seconds", pa.float64()), ("error", pa.string()), ("n", pa.int64()), ("mean", numbers), ("top", numbers), ("squares", pa.float64())]))


def embed_wav_folder(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One embedding of 64 values for each WAV file under ``root``, whatever its rate and channels.

    A file is averaged to one channel, brought to 16 kHz, padded to at least one window and turned
    into log-mel frames. Their cells are normalised by one mean and standard deviation over all
    files; the embedding is the mean plus the maximum of each band. As normalising is linear, it is
    applied to the pooled values, so every file is decoded once and its frames are never stored.

    Returns path, seconds, error and embedding. A file that cannot be read has null seconds, one
    without samples 0; both have an error and no embedding. Writes ``statistics``, ``embeddings`` and
    ``quarantine`` (the files with an error) to the new folder ``out_dir``.
    """
    ship_package(spark)
    out_dir = out_dir or scratch_path(spark, "wav-embeddings")
    media.media_files(spark, root, ".wav").select("path", "content").mapInArrow(_pool_wav, _POOLED).write.parquet(f"{out_dir}/pooled")
    pooled = spark.read.schema(_POOLED).parquet(f"{out_dir}/pooled")

    bands = F.aggregate("mean", F.lit(0.0), lambda total, x: total + x) / F.size("mean")
    sums = pooled.agg(F.sum("n").alias("cells"), (F.sum(F.col("n") * bands) / F.sum("n")).alias("mean"), F.sum("squares").alias("squares"))
    deviation = F.sqrt(F.greatest(F.col("squares") / F.col("cells") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    sums.select("cells", "mean", F.greatest(deviation, F.lit(EPS32)).alias("std")).write.parquet(f"{out_dir}/statistics")
    statistics = one_row(spark.read.parquet(f"{out_dir}/statistics"))

    embedding = F.zip_with("mean", "top", lambda mean, top: (mean + top - 2 * F.col("s.mean")) / F.col("s.std"))
    rows = pooled.withColumn("s", statistics).select("path", "seconds", "error", embedding.alias("embedding"))
    rows.filter("error is null").select("path", "seconds", "embedding").write.parquet(f"{out_dir}/embeddings")
    rows.filter("error is not null").select("path", "seconds", "error").write.parquet(f"{out_dir}/quarantine")
    return rows
