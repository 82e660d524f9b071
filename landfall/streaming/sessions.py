"""Sessions of activity per record key, kept right however late a record arrives.

Time is divided into slots as long as the gap that ends a session, so records
of a key in one slot always belong together. The state of a key and slot is its
first and last time and its number of records: a busy key doesn't make it
large, and a late record touches one slot only. Whenever a slot changes, it is
written anew and replaces what was written before. Sessions that span slots are
joined when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.plans.broker import POSITION
from landfall.streaming.batches import with_trigger
from landfall.streaming.keyed_tables import PROVIDER, ROCKSDB

GAP = 30 * 60 * 1_000_000  # microseconds without a record that end a session


def account_sessions(records: DataFrame, out_folder: str, checkpoint: str, *, gap: int = GAP,
                     available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Group each key's broker records into sessions that end after ``gap`` microseconds without a record.

    Every position counts once, across restarts too; records without a key are
    left out. Read the sessions with :func:`current_sessions` and the same gap.
    Needs the RocksDB state store.
    """
    if records.sparkSession.conf.get(PROVIDER) != ROCKSDB:
        raise ValueError(f"set {PROVIDER} to {ROCKSDB}: keyed state needs it")
    time = F.unix_micros("timestamp")
    once = records.where("key IS NOT NULL").select(*POSITION, "key", time.alias("time")).dropDuplicates(POSITION)
    slot = F.col("time") - F.pmod("time", F.lit(gap))
    slots = once.groupBy("key", slot.alias("slot")).agg(
        F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_folder.rstrip('/')}/batch_id={batch_id}")

    w = slots.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(w, available_now, processing_time).start()


def current_sessions(spark: SparkSession, out_folder: str, gap: int = GAP) -> DataFrame:
    """All sessions as of the last micro-batch: key, started_at, ended_at, records."""
    # Slots only ever grow, so the widest values are the latest.
    slots = spark.read.parquet(out_folder).groupBy("key", "slot").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.max("count").alias("count"))
    in_time = Window.partitionBy("key").orderBy("start")  # slots of a key, not its records
    begins = F.coalesce(F.col("start") - F.lag("end").over(in_time) >= gap, F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(in_time))
    return numbered.groupBy("key", "number").agg(
        F.timestamp_micros(F.min("start")).alias("started_at"), F.timestamp_micros(F.max("end")).alias("ended_at"),
        F.sum("count").alias("records")).drop("number")


# Reference SQL (DuckDB) with the default gap: runs of the sorted records of a key.
SESSIONS_SQL = """
WITH once AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM broker_records WHERE key IS NOT NULL),
begun AS (SELECT *, coalesce("timestamp" - lag("timestamp") OVER w >= INTERVAL 30 MINUTE, true) AS begins
          FROM once WINDOW w AS (PARTITION BY key ORDER BY "timestamp", topic, "partition", "offset")),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER w AS number
             FROM begun WINDOW w AS (PARTITION BY key ORDER BY "timestamp", topic, "partition", "offset"))
SELECT key, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS records FROM numbered GROUP BY key, number
"""
