"""Reconciliation jobs over landed files."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.messages import JSON_OPTIONS
from landfall.functions.payloads import pack_gzip
from landfall.functions.records import DECIMAL
from landfall.functions.staging import with_column_once
from landfall.functions.temporal import path_date, utc_midnight_after
from landfall.plans.ingest import decoded_landing_lines
from landfall.sources.tables import read_table


def late_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files modified at or after midnight UTC ending the date in their ``dt=`` path segment."""
    lines = read_table(spark, tables_dir, "landing_lines")
    files = lines.groupBy("source_file").agg(F.max("file_modified").alias("file_modified"))
    dated = files.withColumn("path_date", path_date(F.col("source_file")))
    end = utc_midnight_after(F.col("path_date"))
    return dated.where(F.col("path_date").isNotNull() & (F.col("file_modified") >= end)).select(
        "source_file", "path_date", "file_modified",
        (F.unix_micros("file_modified") - F.unix_micros(end)).alias("delay_us"))


VALUE_TYPES = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}  # all else is a number


def _last_entries(parsed: Column) -> Column:
    """The entries of the first of two maps; a key that was written repeatedly is there as often, and its last entry counts."""
    entries = F.map_entries(parsed[0])
    return F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))


def sent_fields(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per line and top-level key of its JSON object, with ``field`` and ``json_type``; see ``landed_field_report``.

    A line is read as VARIANT values, which know their type. That fails where a
    nested value repeats a key; such a line is read again as text, and there a
    quoted number, ``true`` or ``{`` can't be told from a bare one.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped = F.concat(F.lit("["), F.col(text_col), F.lit(f',{{"{sentinel}":true}}]'))
    whole = lambda c: F.coalesce((F.size(c) == 2) & F.map_contains_key(F.col(c)[1], sentinel), F.lit(False))
    parsed = with_column_once(lines, "_typed", F.from_json(wrapped, "array<map<string, variant>>", JSON_OPTIONS))
    parsed = with_column_once(parsed, "_plain", F.when(~whole("_typed"), F.from_json(wrapped, "array<map<string, string>>", JSON_OPTIONS)))

    names = F.create_map(*(F.lit(x) for pair in VALUE_TYPES.items() for x in pair))
    kind = lambda v: F.regexp_extract(F.coalesce(F.schema_of_variant(v), F.lit("VOID")), "^[A-Z]+", 0)
    seen = lambda v: (F.when(v.isNull(), "null").when(v.startswith("{"), "object").when(v.startswith("["), "array")
                      .when(v.isin("true", "false"), "boolean").when(v.rlike(DECIMAL), "number").otherwise("string"))
    field = lambda e, json_type: F.struct(e["key"].alias("field"), json_type.alias("json_type"))
    typed = F.transform(_last_entries(F.col("_typed")), lambda e: field(e, F.coalesce(F.try_element_at(names, kind(e["value"])), F.lit("number"))))
    plain = F.transform(_last_entries(F.col("_plain")), lambda e: field(e, seen(e["value"])))
    return parsed.select(*lines.columns, F.inline(F.when(whole("_typed"), typed).when(whole("_plain"), plain)))


def landed_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which top-level fields and value types the landed lines really hold, how often, in how many files and when.

    Lines that are exactly one JSON object count, whether or not the load takes
    them. Files are counted from one row per field, type and file.
    """
    fields = sent_fields(read_table(spark, tables_dir, "landing_lines"))
    by_file = fields.groupBy("field", "json_type", "source_file").agg(
        F.count("*").alias("lines"), F.min("file_modified").alias("first"), F.max("file_modified").alias("last"))
    return by_file.groupBy("field", "json_type").agg(
        F.sum("lines").alias("lines"), F.count("source_file").alias("files"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def missing_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of valid landed lines that the raw table lacks, with line count and first file."""
    valid = decoded_landing_lines(spark, tables_dir).where(F.col("msg.ok") & F.col("msg.id").isNotNull())
    per_id = valid.groupBy(F.col("msg.id").alias("id")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("source_file").alias("first_file"))
    # Raw ids repeat (reloads, retried loads); deduplicate them with a partial
    # aggregation first so that a hot id cannot skew the anti-join.
    raw_ids = read_table(spark, tables_dir, "raw_messages").select("id").where(F.col("id").isNotNull()).distinct()
    return per_id.join(raw_ids, "id", "left_anti")


def compress_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line's text packed as a gzip stream."""
    lines = read_table(spark, tables_dir, "landing_lines")
    return lines.select("source_file", "line_number", pack_gzip(F.col("value")).alias("packed"))


# Reference SQL (DuckDB, tables as views under their names).
LATE_FILES_SQL = """
WITH files AS (
  SELECT source_file, max(file_modified) AS file_modified,
    try_strptime(nullif(regexp_extract(source_file, '(?:^|/)dt=(\\d{4}-\\d{2}-\\d{2})(?:/|$)', 1), ''), '%Y-%m-%d')::DATE AS path_date
  FROM landing_lines GROUP BY source_file)
SELECT source_file, path_date, file_modified,
  epoch_us(file_modified) - epoch_us(timezone('UTC', (path_date + 1)::TIMESTAMP)) AS delay_us
FROM files WHERE path_date IS NOT NULL
  AND epoch_us(file_modified) >= epoch_us(timezone('UTC', (path_date + 1)::TIMESTAMP))
"""
