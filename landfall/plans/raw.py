"""Jobs over the append-only raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.temporal import week_start
from landfall.operators.conform import conform
from landfall.operators.rows import when_not_null, when_null
from landfall.schemas import RAW_COLUMNS
from landfall.sinks.tables import replace_rows
from landfall.sinks.versions import write_next_version
from landfall.sources.tables import read_table


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_messages").select(*RAW_COLUMNS)


def rows_with_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that carry a location (empty text counts as a value)."""
    return when_not_null(raw_table(spark, tables_dir), "location")


def rows_missing_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose location is NULL."""
    return when_null(raw_table(spark, tables_dir), "location")


def apply_message_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows conformed to the message type: a NULL location becomes UK; rows
    without id or name are left out (see :func:`landfall.operators.conform.conform`
    for the rejected side)."""
    ok, _ = conform(raw_table(spark, tables_dir))
    return ok


def latest_per_id(raw: DataFrame) -> DataFrame:
    """One row per non-NULL id: the greatest insertion time, then run id, name,
    location, NULL lowest.

    A max over a struct is aggregated partially on the map side, so an id
    loaded many times costs one row per task in the shuffle.
    """
    latest = F.max(F.struct("insertion_timestamp", "run_id", "name", "location"))
    return raw.where(F.col("id").isNotNull()).groupBy("id").agg(latest.alias("_w")).select(
        F.col("_w.location").alias("location"), F.col("_w.name").alias("name"), "id",
        F.col("_w.insertion_timestamp").alias("insertion_timestamp"), F.col("_w.run_id").alias("run_id"),
    )


def dedupe_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table collapsed to the latest load of each message id."""
    return latest_per_id(raw_table(spark, tables_dir))


def store_deduped(spark: SparkSession, tables_dir: str, out_root: str) -> int:
    """Store the latest row per message id as the next version under ``out_root``;
    the raw table itself is left unchanged."""
    return write_next_version(dedupe_raw_messages(spark, tables_dir), out_root)


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load run: rows, distinct and NULL ids, NULL locations, first and last insert."""
    raw = raw_table(spark, tables_dir)
    return raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.col("location").isNull()).alias("null_locations"),
        F.min("insertion_timestamp").alias("first_insert"),
        F.max("insertion_timestamp").alias("last_insert"),
    )


def weekly_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC load week and exact location: rows and distinct ids."""
    raw = raw_table(spark, tables_dir)
    return raw.groupBy(week_start(F.col("insertion_timestamp")).alias("week_start"), "location").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))


def repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of load runs that share message ids, with how many they share and hold.

    The run whose first insert is earlier comes first; one without any time is
    the later one, and ties go by run id. When one file was loaded twice, all
    three numbers are equal. Ids found in the same set of runs are counted
    before runs are paired, so a repeated load of many ids makes one pair, not
    one per id.
    """
    loads = raw_table(spark, tables_dir).where("id IS NOT NULL AND run_id IS NOT NULL").groupBy("run_id", "id").agg(
        F.min("insertion_timestamp").alias("first"))
    runs = loads.groupBy("run_id").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("ids"))
    together = loads.groupBy("id").agg(F.array_sort(F.collect_set("run_id")).alias("runs")).where(F.size("runs") > 1)
    together = together.groupBy("runs").agg(F.count(F.lit(1)).alias("ids"))
    one = together.select("runs", "ids", F.explode("runs").alias("a"))
    both = one.select("a", F.explode(F.filter("runs", lambda run: run > F.col("a"))).alias("b"), "ids")
    shared = both.groupBy("a", "b").agg(F.sum("ids").alias("shared_ids"))

    age = F.struct(F.col("first").isNull(), "first", "run_id")
    side = lambda name: runs.select(F.col("run_id").alias(name), F.struct(age.alias("age"), "run_id", "ids").alias(f"run_{name}"))
    pairs = shared.join(side("a"), "a").join(side("b"), "b")
    in_turn = F.col("run_a.age") < F.col("run_b.age")
    earlier, later = F.when(in_turn, F.col("run_a")).otherwise(F.col("run_b")), F.when(in_turn, F.col("run_b")).otherwise(F.col("run_a"))
    return pairs.select(earlier.alias("earlier"), later.alias("later"), "shared_ids").select(
        F.col("earlier.run_id").alias("earlier_run"), F.col("later.run_id").alias("later_run"), "shared_ids",
        F.col("earlier.ids").alias("earlier_ids"), F.col("later.ids").alias("later_ids"))


def latest_run(raw: DataFrame) -> str | None:
    """The run id of the row inserted last (ties: the greatest run id); None without any run."""
    return raw.where("run_id IS NOT NULL").agg(F.max(F.struct("insertion_timestamp", "run_id")).alias("last")).select("last.run_id").first()[0]


def undo_load(spark: SparkSession, table: str, run_id: str, folder: str) -> None:
    """Take the rows of load ``run_id`` out of the raw table ``table``; all other rows stay.

    The remaining rows are written to a new place below ``folder``, and the
    catalog then points the table there in one step, so readers find the whole
    load or none of it. The files from before are left for readers that still
    use them. Undoing a load again changes nothing. Don't load while this runs:
    rows appended in between would stay behind in the old place.
    """
    if run_id is None:
        raise ValueError("a run id is needed; rows without one belong to no load")
    replace_rows(spark.table(table).where(~F.col("run_id").eqNullSafe(run_id)), table, folder)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the tests compare each job with its statement.
ROWS_WITH_LOCATION_SQL = """
SELECT location, name, id, insertion_timestamp, run_id FROM raw_messages WHERE location IS NOT NULL
"""

ROWS_MISSING_LOCATION_SQL = """
SELECT location, name, id, insertion_timestamp, run_id FROM raw_messages WHERE location IS NULL
"""

MESSAGE_DEFAULTS_SQL = """
SELECT coalesce(location, 'UK') AS location, name, id, insertion_timestamp, run_id
FROM raw_messages WHERE id IS NOT NULL AND name IS NOT NULL
"""

LATEST_PER_ID_SQL = """
SELECT location, name, id, insertion_timestamp, run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY insertion_timestamp DESC NULLS LAST,
    run_id DESC NULLS LAST, name DESC NULLS LAST, location DESC NULLS LAST) AS rn
  FROM raw_messages WHERE id IS NOT NULL) WHERE rn = 1
"""

RUN_AUDIT_SQL = """
SELECT run_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
  count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE location IS NULL) AS null_locations,
  min(insertion_timestamp) AS first_insert, max(insertion_timestamp) AS last_insert
FROM raw_messages GROUP BY run_id
"""

WEEKLY_LOCATION_COUNTS_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', insertion_timestamp)) AS DATE) AS week_start, location,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM raw_messages GROUP BY ALL
"""

# Every id is joined to itself over the runs that hold it.
REPEATED_LOADS_SQL = """
WITH loads AS (SELECT DISTINCT id, run_id FROM raw_messages WHERE id IS NOT NULL AND run_id IS NOT NULL),
runs AS (SELECT run_id, min(insertion_timestamp) AS first, count(DISTINCT id) AS ids
         FROM raw_messages WHERE id IS NOT NULL AND run_id IS NOT NULL GROUP BY run_id)
SELECT a.run_id AS earlier_run, b.run_id AS later_run, count(*) AS shared_ids, a.ids AS earlier_ids, b.ids AS later_ids
FROM loads x JOIN loads y USING (id) JOIN runs a ON a.run_id = x.run_id JOIN runs b ON b.run_id = y.run_id
WHERE a.first < b.first OR (a.first IS NOT NULL AND b.first IS NULL)
  OR (a.first IS NOT DISTINCT FROM b.first AND a.run_id < b.run_id)
GROUP BY ALL
"""
