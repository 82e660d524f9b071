"""Jobs over the broker log: decoding, inspection, checks and estimates.

All of them read the broker records table (the connector's schema) from a
folder. Decoding is a narrow per-record projection; the checks that need
order within a topic partition use :func:`landfall.operators.sequence.running_max`,
which keeps a hot partition spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.payloads import utf8_text
from landfall.functions.temporal import iso_instant, parse_iso_instant, utc_date, week_start
from landfall.operators.sequence import DEFAULT_CHUNK, chunk_of, running_max
from landfall.operators.rows import process_rows as run_rows
from landfall.operators.tagged import tag_rows
from landfall.schemas import BROKER_COLUMNS, RAW_COLUMNS
from landfall.sinks.versions import write_next_version
from landfall.sources.broker import (
    STATUS_BAD_MESSAGE,
    STATUS_BAD_PAYLOAD,
    STATUS_OK,
    decode_records,
    header_entries,
    select_topics,
)
from landfall.sources.tables import read_table

POSITION = ["topic", "partition", "offset"]


def broker_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "broker_records")


def distinct_positions(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset); redelivered copies are exact, so any copy is kept."""
    return records.dropDuplicates(POSITION)


def broker_topic_scan(spark: SparkSession, tables_dir: str,
                      topics: Sequence[str] = ("ingest.messages", "ingest.replay")) -> DataFrame:
    """Records of the chosen topics with the connector's fixed schema, copies and headers kept."""
    return select_topics(broker_log(spark, tables_dir), topics)


def decoded_messages(records: DataFrame, with_sent_at: bool = False) -> DataFrame:
    """Decoded records flattened: position, key text, status, message fields and time.

    ``with_sent_at`` also reads the producer's ``sent_at`` text; it is left out
    otherwise, so jobs that do not need it do not parse it.
    """
    extra = ("sent_at",) if with_sent_at else ()
    return decode_records(records, extra).select(
        *POSITION, "key_text", "status",
        F.col("msg.id").alias("id"), F.col("msg.name").alias("name"),
        F.col("msg.location").alias("location"), *[F.col(f"msg.{f}").alias(f) for f in extra],
        "timestamp",
    )


def decode_broker_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its key as text, a decode status and the message fields when ok."""
    return decoded_messages(broker_log(spark, tables_dir), with_sent_at=True).drop("timestamp")


def split_record_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per header entry of every record, order and repeated keys kept."""
    return header_entries(broker_log(spark, tables_dir))


def filter_non_uk_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages whose location is anything but exactly ``UK``; a missing location is not UK."""
    d = decoded_messages(broker_log(spark, tables_dir))
    return d.where((F.col("status") == STATUS_OK) & ~F.col("location").eqNullSafe("UK")).select(
        *POSITION, "id", "name", "location"
    )


def with_sent_at(decoded: DataFrame) -> DataFrame:
    """Add ``zone`` and ``sent_at_utc`` parsed from the ``sent_at`` text."""
    parsed = decoded.withColumn("__sent", parse_iso_instant(F.col("sent_at")))
    return parsed.withColumn("zone", F.col("__sent.zone")).withColumn(
        "sent_at_utc", F.col("__sent.instant")
    ).drop("__sent")


def parse_sent_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer's ``sent_at`` text of each valid message as a UTC instant and a region."""
    d = decoded_messages(broker_log(spark, tables_dir), with_sent_at=True)
    d = d.where((F.col("status") == STATUS_OK) & F.col("sent_at").isNotNull())
    return with_sent_at(d).select(*POSITION, "sent_at", "zone", "sent_at_utc")


def format_iso_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record times as ISO-8601 UTC text with three fraction digits."""
    r = broker_log(spark, tables_dir)
    return r.select(*POSITION, iso_instant(F.col("timestamp")).alias("ts_text"))


def week_start_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's week: the Monday on or before its UTC date."""
    r = broker_log(spark, tables_dir)
    return r.select(*POSITION, week_start(F.col("timestamp")).alias("week_start"))


def tag_decoded(decoded: DataFrame) -> DataFrame:
    """Tag decoded records: ``main`` for valid messages, ``no_location`` for those
    among them without a location, ``rejected`` for undecodable values."""
    status = F.col("status")
    tagged = tag_rows(decoded, {
        "main": status == STATUS_OK,
        "no_location": (status == STATUS_OK) & F.col("location").isNull(),
        "rejected": status.isin(STATUS_BAD_PAYLOAD, STATUS_BAD_MESSAGE),
    })
    return tagged.select("tag", *POSITION, "id", "name", "location")


def tagged_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tagged output rows of one decoding pass over the broker log."""
    return tag_decoded(decoded_messages(broker_log(spark, tables_dir)))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions that occur more than once, with their number of copies."""
    r = broker_log(spark, tables_dir)
    return r.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def compact_log(records: DataFrame) -> DataFrame:
    """The record with the greatest offset of every topic, partition and key, unless it is a tombstone.

    Records without a key are left out. Each task first reduces its records to
    one per key, so a hot key sends one record per task.
    """
    by = ["topic", "partition", "key"]
    latest = F.max_by(F.struct(*(c for c in BROKER_COLUMNS if c not in by)), "offset")
    kept = records.where("key IS NOT NULL").groupBy(*by).agg(latest.alias("r")).where("r.value IS NOT NULL")
    return kept.select(*(F.col(c if c in by else f"r.{c}").alias(c) for c in BROKER_COLUMNS))


def compact_broker_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker log compacted to what consumers need to rebuild keyed state."""
    return compact_log(broker_log(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Holes between consecutive present offsets of each topic partition."""
    offs = broker_log(spark, tables_dir).select(*POSITION).distinct()
    prev = running_max(offs, ["topic", "partition"], ["offset"], F.col("offset"), "after_offset",
                       [chunk_of("offset", chunk)], keys_not_null=True)
    return prev.where(F.col("offset") - F.col("after_offset") > 1).select(
        "topic", "partition", "after_offset", F.col("offset").alias("before_offset"),
        (F.col("offset") - F.col("after_offset") - 1).alias("missing"),
    )


def late_records(spark: SparkSession, tables_dir: str, threshold_us: int = 10 * 60 * 1_000_000,
                 chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Records whose time is more than ``threshold_us`` earlier than the latest
    time of an earlier offset in their partition."""
    recs = distinct_positions(broker_log(spark, tables_dir).select(*POSITION, "timestamp"))
    withmax = running_max(recs, ["topic", "partition"], ["offset"], F.col("timestamp"), "max_before",
                          [chunk_of("offset", chunk)], keys_not_null=True)
    lateness = F.unix_micros("max_before") - F.unix_micros("timestamp")
    return withmax.where(lateness > threshold_us).select(
        *POSITION, "timestamp", "max_before", lateness.alias("lateness_us")
    )


def lags(records: DataFrame) -> DataFrame:
    """Distinct valid records with ``sent_at`` text, with ``lag_s``: record time minus the
    sent instant, NULL where the text does not parse.

    Records are decoded where they are read and only the few columns needed
    are de-duplicated, so the shuffle carries positions and times, not values.
    Callers aggregate with functions that skip NULL rather than filtering on
    ``lag_s``, which would make Spark evaluate the parse twice.
    """
    d = decoded_messages(records, with_sent_at=True).where(
        (F.col("status") == STATUS_OK) & F.col("sent_at").isNotNull())
    d = distinct_positions(d.select(*POSITION, "timestamp", "status", "sent_at"))
    d = with_sent_at(d)
    lag = (F.unix_micros("timestamp") - F.unix_micros("sent_at_utc")) / F.lit(1_000_000.0)
    return d.withColumn("lag_s", lag.cast("double"))


def ingest_lag_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: count, minimum, mean and maximum producer-to-broker delay in seconds."""
    return lags(broker_log(spark, tables_dir)).groupBy("topic").agg(
        F.count("lag_s").alias("records"), F.min("lag_s").alias("min_lag_s"),
        F.avg("lag_s").alias("avg_lag_s"), F.max("lag_s").alias("max_lag_s"),
    ).where(F.col("records") > 0)


def approx_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per topic: median, 90th and 99th percentile of delay, rank error about 1/accuracy of n."""
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    return lags(broker_log(spark, tables_dir)).groupBy("topic").agg(
        q.alias("q"), F.count("lag_s").alias("n")).where(F.col("n") > 0).select(
        "topic", F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p90_lag_s"),
        F.col("q")[2].alias("p99_lag_s"),
    )


def approx_distinct_ids_by_topic(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per topic: estimated number of distinct valid message ids (HyperLogLog++, relative sd ``rsd``)."""
    d = decoded_messages(broker_log(spark, tables_dir))
    d = d.where((F.col("status") == STATUS_OK) & F.col("id").isNotNull())
    return d.groupBy("topic").agg(F.approx_count_distinct("id", rsd).alias("approx_ids"))


def approx_distinct_accounts_by_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated number of distinct record keys, compared as bytes."""
    r = broker_log(spark, tables_dir).where(F.col("key").isNotNull())
    return r.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct(F.hex("key"), rsd).alias("approx_accounts")
    )


def approx_heavy_keys(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Record keys carrying at least ``share`` of all keyed records, with their counts.

    Counts come from a partially aggregated group-by, so a hot key is summed
    on the map side; the total is a scalar subquery.
    """
    keyed = broker_log(spark, tables_dir).where(F.col("key").isNotNull())
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("approx_records"))
    return counts.where(F.col("approx_records") >= F.lit(share) * total).select(
        utf8_text(F.col("key")).alias("key_text"), "approx_records"
    )


def name_tokens(row, options):
    """Caller code for :func:`landfall.operators.rows.process_rows`: one row per word of
    the record key's text at least ``min_length`` long; a record without a key
    yields one row of NULLs."""
    key = row.get("key_text")
    if key is None:
        yield None
        return
    for word in key.replace("-", " ").split():
        if len(word) >= options.get("min_length", 1):
            yield {"topic": row["topic"], "partition": row["partition"], "offset": row["offset"], "token": word}


def process_rows(spark: SparkSession, tables_dir: str, min_length: int = 4) -> DataFrame:
    """Run caller code over every broker record with the job's options (here: key tokens)."""
    records = broker_log(spark, tables_dir).select(*POSITION, utf8_text(F.col("key")).alias("key_text"))
    return run_rows(records, name_tokens, "topic string, partition int, offset long, token string",
                    {"min_length": min_length})


def upsert_messages_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every message id across the raw table and the broker.

    Versions are ordered by version time (NULL lowest), then broker before
    raw at equal times, then topic, partition, offset, then run id, name and
    location. One partially aggregated max per id picks the winner, so an id
    with many versions never gathers them in one place.
    """
    raw = read_table(spark, tables_dir, "raw_messages").select(*RAW_COLUMNS).where(F.col("id").isNotNull())
    null_s = F.lit(None).cast("string")
    raw_v = raw.select("id", F.struct(
        F.col("insertion_timestamp").alias("t"), F.lit(0).alias("src"),
        null_s.alias("topic"), F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.col("run_id"), F.col("name"), F.col("location")).alias("v"))
    dec = decoded_messages(broker_log(spark, tables_dir)).where(
        (F.col("status") == STATUS_OK) & F.col("id").isNotNull())
    broker_v = dec.select("id", F.struct(
        F.col("timestamp").alias("t"), F.lit(1).alias("src"), "topic", "partition", "offset",
        null_s.alias("run_id"), F.col("name"), F.col("location")).alias("v"))
    best = raw_v.unionByName(broker_v).groupBy("id").agg(F.max("v").alias("w"))
    return best.select(
        "id", F.col("w.name").alias("name"), F.col("w.location").alias("location"),
        F.when(F.col("w.src") == 1, F.lit("broker")).otherwise(F.lit("raw")).alias("source"),
        F.col("w.t").alias("updated_at"),
    )


def store_upserted(spark: SparkSession, tables_dir: str, out_root: str) -> int:
    """Store the latest version of every message as the next table version under
    ``out_root``. The winner per id depends only on the input, so a rerun on
    the same input stores the same table."""
    return write_next_version(upsert_messages_by_id(spark, tables_dir), out_root)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return, where no message decoding is involved.
TOPIC_SCAN_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, headers
FROM broker_records WHERE topic IN ('ingest.messages', 'ingest.replay')
"""

HEADER_ENTRIES_SQL = """
SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS position,
  headers[i].key AS header_key, headers[i].value AS header_value
FROM (SELECT *, generate_subscripts(headers, 1) AS i FROM broker_records WHERE len(headers) > 0)
"""

ISO_INSTANTS_SQL = """
SELECT topic, "partition", "offset", strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_text
FROM broker_records
"""

WEEK_START_SQL = """
SELECT topic, "partition", "offset", CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week_start
FROM broker_records
"""

REDELIVERED_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM broker_records GROUP BY ALL HAVING count(*) > 1
"""

COMPACT_LOG_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, headers
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
      FROM broker_records WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev AS after_offset, "offset" AS before_offset, "offset" - prev - 1 AS missing
FROM (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM broker_records))
WHERE "offset" - prev > 1
"""

LATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", "timestamp", max_before,
  epoch_us(max_before) - epoch_us("timestamp") AS lateness_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
            FROM broker_records))
WHERE epoch_us(max_before) - epoch_us("timestamp") > 600000000
"""

HEAVY_KEYS_SQL = """
SELECT decode(key) AS key_text, count(*) AS approx_records FROM broker_records WHERE key IS NOT NULL
GROUP BY key HAVING count(*) >= 0.01 * (SELECT count(*) FROM broker_records WHERE key IS NOT NULL)
"""


def broker_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and decode status: records and distinct positions, to watch decode health."""
    d = decoded_messages(broker_log(spark, tables_dir))
    return d.groupBy("topic", "status").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition", "offset").alias("positions"),
    )
