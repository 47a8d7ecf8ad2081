"""Session helpers: shipping the package to Python workers and locating shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyarrow import fs
from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    """Make ``sonicframe`` importable on Python workers (once per SparkContext).

    Functions given to ``applyInPandas`` / ``mapInArrow`` are pickled by reference, so the
    workers must be able to import this package even when the application was started from
    another directory.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    out_dir = tempfile.mkdtemp(prefix="sonicframe-pkg-")
    archive = os.path.join(out_dir, "sonicframe.zip")
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(_PACKAGE_DIR):
            if "__pycache__" in base:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, configuring one only when the session has none.

    On a cluster ``spark.checkpoint.dir`` names a shared file system folder and is used as is.
    Local sessions without the setting get a fresh folder of their own; on a cluster the setting
    is required, as executors cannot read a folder on the driver's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.replace("file:", "", 1) if current.startswith("file:/") else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="sonicframe-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointer(spark: SparkSession):
    """A function that writes a DataFrame to the shared checkpoint folder and returns it read
    back: later jobs that read it several times start from the written rows, and a lost
    executor costs a re-read rather than a recomputation of the whole lineage."""
    checkpoint_root(spark)
    return lambda df: df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address that Spark uses, and the name of the file there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def local_session(app: str = "sonicframe", partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, Arrow, no UI)."""
    return (
        SparkSession.builder.master("local[*]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
