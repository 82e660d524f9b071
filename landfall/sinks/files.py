"""Partitioned file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.temporal import week_start


def write_by_week(df: DataFrame, folder: str, ts: str = "insertion_timestamp") -> None:
    """Write ``df`` as Parquet under ``folder``, one sub-folder per UTC ``week_start`` of ``ts``.

    Rows are only sorted within their tasks (no shuffle), so each task writes
    at most one file per week it holds and a large week is spread over tasks.
    """
    out = df.withColumn("week_start", week_start(F.col(ts)))
    out.sortWithinPartitions("week_start").write.mode("errorifexists").partitionBy("week_start").parquet(folder)


def read_by_week(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_by_week`; a filter on ``week_start`` prunes folders."""
    full = T.StructType(schema.fields + [T.StructField("week_start", T.DateType())])
    return spark.read.schema(full).parquet(folder)
