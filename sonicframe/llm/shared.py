"""Reading tables and cutting lineage for the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonicframe.session import scratch_path, ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, and make this library importable on the Python workers that will use it."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back. Later
    steps start from those files, so a lost executor costs a read instead of the whole lineage."""
    ship_package(df.sparkSession)
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
