"""Loading quarantined lines again once their producers have corrected them.

A log remembers which positions were loaded, and with which rows. A replay
first writes its rows to the log and then copies them to the target as one
batch, which a repeated write replaces. A replay that failed in between is
finished by the next one, so every line is loaded once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.messages import decode_messages
from landfall.operators.stamping import stamp_rows
from landfall.schemas import RAW_COLUMNS
from landfall.session import load_clock, new_run_id
from landfall.sinks.tables import BATCH_COLUMN, has_batches, qualified_table_name, write_batch
from landfall.streaming.batches import path_exists

LINE = ["source_file", "line_number"]


def replayed_lines(spark: SparkSession, log: str) -> DataFrame | None:
    """The rows that replays loaded so far, with the position of their line; None before the first replay."""
    return spark.read.parquet(log) if path_exists(spark, log) else None


def waiting_lines(quarantine: DataFrame, log: str) -> DataFrame:
    """The quarantined lines that no replay has loaded."""
    done = replayed_lines(quarantine.sparkSession, log)
    return quarantine if done is None else quarantine.join(done.select(*LINE), LINE, "left_anti")


def replay_quarantine(quarantine: DataFrame, corrections: DataFrame, target_table: str, log: str, *,
                      run_id: str | None = None, clock: datetime | None = None) -> str:
    """Append the corrected lines of ``quarantine`` to ``target_table``; return the run id.

    ``corrections`` has source_file, line_number, resend_id and value. The one
    with the greatest resend_id counts. Lines without a valid correction stay in
    quarantine, and corrections of other lines are ignored. The target must be
    partitioned by ``load_batch``.
    """
    spark = quarantine.sparkSession
    if not has_batches(spark, target_table):
        raise ValueError(f"{target_table} must be partitioned by {BATCH_COLUMN} to be loaded exactly once")
    run_id = run_id or new_run_id()
    newest = corrections.groupBy(*LINE).agg(F.max_by("value", "resend_id").alias("value"))
    lines = waiting_lines(quarantine, log).select(*LINE).distinct().join(newest, LINE)
    valid = decode_messages(lines, "value").where("msg.ok")
    stamped = stamp_rows(valid, run_id, load_clock(clock), keep=LINE)
    stamped.write.mode("overwrite").parquet(f"{log.rstrip('/')}/{BATCH_COLUMN}=replay-{run_id}")

    logged = spark.read.parquet(log)
    there = {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {qualified_table_name(target_table)}").collect()}
    for (batch,) in logged.select(BATCH_COLUMN).distinct().collect():  # one per replay
        if batch not in there:
            write_batch(logged.where(F.col(BATCH_COLUMN) == batch).select(*RAW_COLUMNS), target_table, batch)
    return run_id
