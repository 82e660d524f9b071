"""Broker records: reading topics and decoding keys, values and headers.

Records come from the Kafka connector (``format("kafka")``) with its fixed
schema, or from any stored table with the same columns, for example a
replayed log. Decoding stays in the JVM except for gzip values, which are
unpacked in an Arrow-batched UDF that sees only the gzip rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.messages import decode_messages
from landfall.functions.payloads import REASON_BAD_PAYLOAD, header_says_gzip, utf8_text, with_payload_text
from landfall.schemas import BROKER_COLUMNS

ALL_TOPICS = ("ingest.messages", "ingest.messages.eu", "ingest.replay")

HEADERS = "array<struct<key:string,value:binary>>"

STATUS_OK = "ok"
STATUS_TOMBSTONE = "tombstone"
STATUS_BAD_PAYLOAD = "bad_payload"
STATUS_BAD_MESSAGE = "bad_message"


def kafka_options(bootstrap_servers: str, topics: Sequence[str], **extra: str) -> dict[str, str]:
    """Connector options: subscribe to ``topics``, committed records only, headers included."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "kafka.isolation.level": "read_committed",
        "includeHeaders": "true",
    }
    opts.update(extra)
    return opts


def read_broker_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **extra: str) -> DataFrame:
    """A stream of broker records of ``topics`` from the Kafka connector."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topics, **extra)).load()


def read_broker_batch(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    **extra: str,
) -> DataFrame:
    """A bounded read of broker records of ``topics`` between two offset specs (JSON or keyword)."""
    opts = kafka_options(bootstrap_servers, topics, startingOffsets=starting_offsets,
                         endingOffsets=ending_offsets, **extra)
    return spark.read.format("kafka").options(**opts).load()


def select_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Records whose topic is exactly one of ``topics``, all connector columns unchanged."""
    return records.where(F.col("topic").isin(list(topics))).select(*BROKER_COLUMNS)


def decode_records(records: DataFrame, extra_text_fields: tuple[str, ...] = ("sent_at",)) -> DataFrame:
    """Add ``key_text``, ``status`` and the decoded message struct ``msg``.

    ``status`` is ``tombstone`` for a NULL value, ``bad_payload`` when a value
    labelled gzip cannot be unpacked, ``bad_message`` when the text is not one
    valid message, else ``ok``. ``msg`` holds id, name, location and
    ``extra_text_fields`` (NULL unless ok) and the rejection reason.
    """
    d = records.withColumn("key_text", utf8_text(F.col("key")))
    d = with_payload_text(d, "value", header_says_gzip(F.col("headers")), "__payload_ok", "__text")
    d = decode_messages(d, "__text", "msg", extra_text_fields)
    status = (
        F.when(F.col("value").isNull(), F.lit(STATUS_TOMBSTONE))
        .when(~F.col("__payload_ok"), F.lit(STATUS_BAD_PAYLOAD))
        .when(F.col("msg.ok"), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_BAD_MESSAGE))
    )
    return d.withColumn("status", status).drop("__payload_ok", "__text")


def with_payload_reason(decoded: DataFrame) -> DataFrame:
    """Records from :func:`decode_records`; those whose value can't be unpacked say so in ``msg.reason``."""
    reason = F.when(F.col("status") == STATUS_BAD_PAYLOAD, F.lit(REASON_BAD_PAYLOAD)).otherwise(F.col("msg.reason"))
    return decoded.withColumn("msg", F.col("msg").withField("reason", reason))


def header_entries(records: DataFrame) -> DataFrame:
    """One row per header entry: topic, partition, offset, 0-based position, key and value."""
    return records.select(
        "topic", "partition", "offset", F.posexplode("headers").alias("position", "header")
    ).select(
        "topic", "partition", "offset", F.col("position").cast("int").alias("position"),
        F.col("header.key").alias("header_key"), F.col("header.value").alias("header_value"),
    )


def headers_as_attributes(headers: Column) -> Column:
    """Headers as a string map, values read as UTF-8; the last entry of a repeated key wins."""
    keys, values = headers["key"], headers["value"].cast("array<string>")
    # Functions on single entries are slow, so only headers that need them go that way:
    # those with a repeated or NULL key or with bytes that are not UTF-8.
    distinct_keys = F.array_except(keys, F.array(F.lit(None).cast("string")))
    plain = (F.size(distinct_keys) == F.size(keys)) & F.is_valid_utf8(F.array_join(values, " "))
    return F.when(plain, F.map_from_arrays(keys, values)).otherwise(_repaired_attributes(headers))


def _repaired_attributes(headers: Column) -> Column:
    entries = F.transform(
        F.coalesce(headers, F.array().cast(HEADERS)),
        lambda h: F.struct(h["key"].alias("key"), utf8_text(h["value"]).alias("value")),
    )
    keyed = F.filter(entries, lambda e: e["key"].isNotNull())
    return F.aggregate(
        keyed,
        F.create_map().cast("map<string,string>"),
        lambda acc, e: F.map_concat(
            F.map_filter(acc, lambda k, v: k != e["key"]), F.create_map(e["key"], e["value"])
        ),
    )


# Column decoders for record keys and values, chosen per field like the
# connector's deserializers.
def decode_string(c):
    """Bytes as UTF-8 text, invalid sequences as U+FFFD."""
    return utf8_text(c)


def decode_bytes(c):
    """Bytes unchanged."""
    return c


def decode_big_endian_int(c):
    """Big-endian two's-complement integer of 1 to 8 bytes; NULL for other lengths."""
    h = F.hex(c)
    negative = F.substring(h, 1, 1) >= F.lit("8")
    extended = F.when(negative, F.lpad(h, 16, "F")).otherwise(F.lpad(h, 16, "0"))
    width = F.length(c)
    return F.when((width >= 1) & (width <= 8), F.conv(extended, 16, -10).cast("long"))


def decode_key_value(records: DataFrame, key_decoder=decode_string, value_decoder=decode_string) -> DataFrame:
    """Decode ``key`` and ``value`` independently, keeping the record's metadata columns."""
    return records.withColumns({"key": key_decoder(F.col("key")), "value": value_decoder(F.col("value"))})
