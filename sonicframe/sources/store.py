"""Append-only ledgers and key-merged snapshot tables on plain Parquet.

A ledger is a Parquet folder that only ever receives appends; its schema may grow, so it is
read back with ``mergeSchema``. A snapshot table is a folder of numbered snapshots: an upsert
reads the newest complete snapshot, merges the updates by key and writes the next snapshot,
so readers never see a half-written table and a failed job leaves the previous one intact.
Folders are resolved through the Hadoop file system of the session, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.operators.util import join_keys

_SNAPSHOT = "snapshot-"


def append_rows(df: DataFrame, ledger_dir: str) -> None:
    """Append rows to a ledger without touching earlier files."""
    df.write.mode("append").parquet(ledger_dir)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every appended row, with the union of all columns (null where a batch lacked one)."""
    return spark.read.option("mergeSchema", "true").parquet(ledger_dir)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def snapshot_numbers(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the complete snapshots (those with a _SUCCESS marker), ascending."""
    root, fs = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_SNAPSHOT) and name[len(_SNAPSHOT):].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(_SNAPSHOT):]))
    return sorted(out)


def snapshot_path(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/{_SNAPSHOT}{number:08d}"


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    nums = snapshot_numbers(spark, table_dir)
    return spark.read.parquet(snapshot_path(table_dir, nums[-1])) if nums else None


def latest_by_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared left to right, NaN largest)."""
    others = [c for c in rows.columns if c not in keys]
    packed = rows.select(*keys, F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]).alias("_ord"),
                         F.struct(*others).alias("_row"))
    best = packed.groupBy(*keys).agg(F.max_by("_row", "_ord").alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*rows.columns)


def upsert(spark: SparkSession, updates: DataFrame, table_dir: str, keys: list[str],
           order: list[str]) -> DataFrame:
    """Merge ``updates`` into the snapshot table by ``keys``; per key the row greatest in
    ``order`` wins (the current row wins ties, so re-applying updates changes nothing).

    Writes the next snapshot and returns it as read back.
    """
    current = read_snapshot(spark, table_dir)
    cols = updates.columns
    upd = updates.select(*cols, F.lit(0).alias("_src"))
    if current is None:
        merged = upd
    else:
        merged = current.select(*cols, F.lit(1).alias("_src")).unionByName(upd)
    winners = latest_by_key(merged, keys, order + ["_src"]).drop("_src")
    nums = snapshot_numbers(spark, table_dir)
    target = snapshot_path(table_dir, (nums[-1] + 1) if nums else 1)
    winners.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*cols)


def anti_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right``."""
    return join_keys(left, right.select(*keys), keys, "left_anti")
