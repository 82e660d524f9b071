"""Text-file sinks: JSON-lines folders, plain or gzip-compressed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.json_out import row_json


def json_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``value`` line per row: a JSON object of its non-NULL columns."""
    return df.select(row_json(list(columns or df.columns)).alias("value"))


def write_json_lines(df: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write ``df`` as JSON-lines text files into ``folder``, which must not exist.

    Files are unordered shards; ``compression="gzip"`` names them ``*.gz`` so
    text readers pick the codec by extension. No NULL or blank line is written.
    """
    json_lines(df).write.mode("errorifexists").option("compression", compression or "none").text(folder)


def read_lines(spark, folder: str) -> DataFrame:
    """Lines of every text file in ``folder``, decompressed by extension, as ``line``."""
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def write_lines(df: DataFrame, column: str, folder: str, compression: str | None = None) -> None:
    """Write one text line per row from the string ``column`` into a new ``folder``.

    Spark would write a NULL as a blank line, so a NULL fails the write.
    """
    checked = df.select(F.when(F.col(column).isNotNull(), F.col(column)).otherwise(
        F.raise_error(F.lit(f"NULL in {column}; text lines cannot hold NULL"))).alias("value"))
    checked.write.mode("errorifexists").option("compression", compression or "none").text(folder)
