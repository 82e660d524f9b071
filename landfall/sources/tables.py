"""Reading the stored tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder`` as ``name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
