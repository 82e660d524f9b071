"""Re-ingesting a bounded time range of the broker log as a batch job.

Offsets are chosen by record time, as the broker's offsets-for-times lookup
does: per topic partition, from the first offset whose time is at or after
``start`` up to (excluding) the first offset whose time is at or after
``end``. Every record between those offsets is read, whatever its own time,
so late records inside the range are kept and none outside are.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.broker import POSITION, distinct_positions
from landfall.plans.ingest import LoadResult, load_messages
from landfall.sources.broker import ALL_TOPICS, decode_records, kafka_options, with_payload_reason


def offset_range(log: DataFrame, start, end) -> DataFrame:
    """Per topic partition: ``first_offset`` and ``end_offset`` (NULL: past the last offset)."""
    ts = F.col("timestamp")
    return log.groupBy("topic", "partition").agg(
        F.min(F.when(ts >= F.lit(start).cast("timestamp"), F.col("offset"))).alias("first_offset"),
        F.min(F.when(ts >= F.lit(end).cast("timestamp"), F.col("offset"))).alias("end_offset"),
    ).where(F.col("first_offset").isNotNull())


def records_in_range(log: DataFrame, start, end) -> DataFrame:
    """The distinct records of ``log`` inside the time-chosen offset range of their partition.

    The range table has one row per topic partition, so the join back is
    cheap; Spark broadcasts it when its measured size allows.
    """
    recs = distinct_positions(log)
    ranges = offset_range(recs, start, end)
    joined = recs.join(ranges, ["topic", "partition"])
    inside = (F.col("offset") >= F.col("first_offset")) & (
        F.col("end_offset").isNull() | (F.col("offset") < F.col("end_offset")))
    return joined.where(inside).drop("first_offset", "end_offset")


def broker_range_options(bootstrap_servers: str, topics: Sequence[str], start: datetime,
                         end: datetime) -> dict[str, str]:
    """Connector options reading, in every partition of ``topics``, from the first offset
    at or after ``start`` to the first at or after ``end`` (the latest offset when none is)."""
    def millis(t: datetime) -> str:
        return str(int(t.timestamp() * 1000))

    return kafka_options(bootstrap_servers, topics, startingTimestamp=millis(start),
                         endingTimestamp=millis(end), startingOffsetsByTimestampStrategy="latest")


def read_broker_range(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                      start: datetime, end: datetime) -> DataFrame:
    """The same range read from the broker itself, offsets looked up by time."""
    return spark.read.format("kafka").options(**broker_range_options(bootstrap_servers, topics, start, end)).load()


def backfill_range(log: DataFrame, target_table: str, start, end, *, topics: Sequence[str] = ALL_TOPICS,
                   run_id: str | None = None, clock: datetime | None = None,
                   quarantine_path: str | None = None) -> LoadResult:
    """Append the valid messages of the records in range to ``target_table``, quarantining the rest with its bytes."""
    chosen = records_in_range(log.where(F.col("topic").isin(list(topics))), start, end)
    decoded = with_payload_reason(decode_records(chosen.where(F.col("value").isNotNull())))
    return load_messages(decoded, target_table, POSITION, run_id=run_id, clock=clock, on_error="route",
                         quarantine_path=quarantine_path, text_col="value")
