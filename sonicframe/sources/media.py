"""Readers for corpus files: segment lists, keyed JSON, file lists, media folders, WAV and
``.npy`` files, and a writer for converted WAV corpora.

Text sources use Spark's CSV, text and JSON readers with declared schemas. Binary media go
through the ``binaryFile`` source; decoding runs in ``mapInArrow`` with the standard ``wave``
module and NumPy, a small batch of files per Arrow batch. A file that cannot be decoded yields
a row with an error instead of failing the job, unless the caller asks to fail.
"""

from __future__ import annotations

import io
import wave
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonicframe.functions.columns import strip_ws

SEGMENT_SCHEMA = T.StructType([
    T.StructField("ytid", T.StringType()),
    T.StructField("start_seconds", T.DoubleType()),
    T.StructField("end_seconds", T.DoubleType()),
    T.StructField("positive_labels", T.StringType()),
])


def _relative(path_col: str, root: str):
    """Path relative to ``root`` ('/' separated, no leading '/'), whatever the URI scheme."""
    tail = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    # binaryFile reports fully qualified paths such as file:/a/b or hdfs://nn/a/b.
    return F.regexp_replace(F.regexp_extract(F.col(path_col), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*(.*)$", 1),
                            "^" + _regex_escape(tail) + "/*", "")


def _regex_escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Segment lists: '#' comment lines, then 'ytid, start, end, "label,label"' lines."""
    return (spark.read.schema(SEGMENT_SCHEMA).option("sep", ", ").option("comment", "#")
            .option("quote", '"').option("header", False).csv(path))


def read_manifest(spark: SparkSession, path: str, schema: str, multi_line: bool = True) -> DataFrame:
    """The columns of ``schema`` from CSV files with a header line, such as manifests and prediction
    files. Columns are found by name, in any order and among others; a missing one is an error. A
    value that isn't of its column's type is null.

    Quoted fields may span lines. Where none does, ``multi_line=False`` lets tasks share a large file.
    """
    wanted = T.StructType.fromDDL(schema)
    rows = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"').csv(path)
    if missing := sorted({field.name for field in wanted} - set(rows.columns)):
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return rows.select(*[F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name) for field in wanted])


def read_keyed_json(spark: SparkSession, path: str, value_schema: str) -> DataFrame:
    """A JSON object keyed by clip id, one object per file, as (key, value struct) rows."""
    text = spark.read.option("wholetext", True).text(path)
    parsed = text.select(F.from_json("value", f"map<string, {value_schema}>").alias("m"))
    return parsed.select(F.explode("m").alias("key", "value"))


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file list, trimmed, blank lines dropped."""
    lines = spark.read.text(path).select(strip_ws("value").alias("line"))
    return lines.filter(F.col("line") != "")


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with ``place``, which sorts them as they stand in the files. A large file is
    read by many tasks; each knows where its share starts, and reads it in order."""
    return spark.read.text(path).select("value", F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("share"), F.monotonically_increasing_id().alias("line")).alias("place"))


def media_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """(path, size, content) of every file under ``root`` whose name ends with ``suffix``.

    Spark's file source gives no row for an empty file but has it in its list of files, so the
    files of that list without a row are added. Files whose names start with '_' or '.' are hidden.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*{suffix}").load(root))
    found = files.select(_relative("path", root).alias("path"), F.col("length").cast("bigint").alias("size"), "content")
    listed = spark.createDataFrame([(unquote(name),) for name in files.inputFiles()], "path string")
    empty = listed.select(_relative("path", root).alias("path")).join(found.select("path"), "path", "left_anti")
    return found.unionByName(empty.select("path", F.lit(0).cast("bigint").alias("size"), F.lit(b"").alias("content")))


def list_media(spark: SparkSession, root: str, suffix: str = ".wav") -> DataFrame:
    """(path, size) of every file under ``root`` whose name ends with ``suffix``.

    File content is never read: only path and length are selected from ``binaryFile``.
    Raises when nothing matches.
    """
    out = media_files(spark, root, suffix).select("path", "size").filter(F.col("path").endswith(suffix))
    if out.limit(1).count() == 0:
        raise FileNotFoundError(f"no '{suffix}' files under {root}")
    return out


# ---------------------------------------------------------------------------------------------
# WAV decoding and encoding
# ---------------------------------------------------------------------------------------------

def decode_wav(data: bytes):
    """(sample_rate, channels, float32 interleaved samples) of a 16-bit PCM WAV file."""
    with wave.open(io.BytesIO(data), "rb") as w:
        if w.getsampwidth() != 2:
            raise ValueError(f"unsupported sample width {w.getsampwidth()}")
        rate, ch, n = w.getframerate(), w.getnchannels(), w.getnframes()
        pcm = np.frombuffer(w.readframes(n), dtype="<i2")
    return rate, ch, (pcm.astype(np.float32) / np.float32(32768.0))


def encode_wav(samples, rate: int, channels: int = 1) -> bytes:
    """16-bit PCM WAV bytes; values are truncated toward zero from v * 32767."""
    x = np.clip(np.asarray(samples, dtype=np.float64), -1.0, 1.0)
    pcm = np.trunc(x * 32767.0).astype("<i2")
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(pcm.tobytes())
    return buf.getvalue()


WAV_SCHEMA = "path string, sample_rate int, channels int, samples array<float>, error string"


def _decode_batches(on_error: str):
    def run(batches):
        for b in batches:
            paths = b.column("path").to_pylist()
            contents = b.column("content")
            rates, chans, samples, errors = [], [], [], []
            for i in range(b.num_rows):
                try:
                    rate, ch, x = decode_wav(contents[i].as_py() or b"")
                    rates.append(rate)
                    chans.append(ch)
                    samples.append(x)
                    errors.append(None)
                except Exception as exc:
                    if on_error == "fail":
                        raise ValueError(f"cannot decode {paths[i]}: {exc}") from exc
                    rates.append(None)
                    chans.append(None)
                    samples.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(rates, pa.int32()), pa.array(chans, pa.int32()),
                 pa.array(samples, pa.list_(pa.float32())), pa.array(errors, pa.string())],
                names=["path", "sample_rate", "channels", "samples", "error"])
    return run


def load_wav(spark: SparkSession, root: str, on_error: str = "record", suffix: str = ".wav") -> DataFrame:
    """Decode every WAV file under ``root`` into (path, sample_rate, channels, samples, error).

    ``on_error='record'`` keeps undecodable files as rows with an error, ``'fail'`` stops.
    """
    if on_error not in ("record", "fail"):
        raise ValueError(f"unknown on_error: {on_error}")
    files = media_files(spark, root, suffix).select("path", "content")
    return files.mapInArrow(_decode_batches(on_error), WAV_SCHEMA)


NPY_SCHEMA = "stem string, n_frames int, frames array<array<float>>, error string"


def _npy_batches(bands_first: bool):
    def run(batches):
        from sonicframe.operators.signal import _nested_float_lists
        for b in batches:
            names = b.column("name").to_pylist()
            contents = b.column("content")
            stems, n_frames, mats, errors = [], [], [], []
            for i in range(b.num_rows):
                stems.append(names[i][:-4] if names[i].endswith(".npy") else names[i])
                try:
                    arr = np.load(io.BytesIO(contents[i].as_py() or b""), allow_pickle=False)
                    if arr.ndim != 2:
                        raise ValueError(f"expected a 2-D array, got shape {arr.shape}")
                    m = arr.T if bands_first else arr
                    mats.append(np.asarray(m, dtype=np.float32))
                    n_frames.append(int(m.shape[0]))
                    errors.append(None)
                except Exception as exc:
                    mats.append(None)
                    n_frames.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), pa.array(n_frames, pa.int32()), _nested_float_lists(mats),
                 pa.array(errors, pa.string())], names=["stem", "n_frames", "frames", "error"])
    return run


def load_npy(spark: SparkSession, root: str, bands_first: bool = True) -> DataFrame:
    """Read ``.npy`` spectrogram files (bands x time when ``bands_first``) as time-first frames."""
    named = media_files(spark, root, ".npy").select(F.regexp_extract("path", r"([^/]*)$", 1).alias("name"), "content")
    return named.mapInArrow(_npy_batches(bands_first), NPY_SCHEMA)


def write_files(rows: DataFrame, dest: str, path_col: str = "path", bytes_col: str = "content") -> None:
    """Write each row's bytes to ``dest``/``path`` from the executors (idempotent overwrite).

    Uses the Arrow file system of ``dest`` (local, object store or HDFS URIs).
    """
    def write_partition(it):
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(dest if "://" in dest else "file://" + dest)
        for r in it:
            target = f"{base.rstrip('/')}/{r[path_col]}"
            filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with filesystem.open_output_stream(target) as out:
                out.write(r[bytes_col])
    rows.select(path_col, bytes_col).foreachPartition(write_partition)
