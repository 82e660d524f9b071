"""Publishing rows to a message topic from the executors, in bounded batches.

The topic client is supplied by the caller as a factory, called once per
partition on the executor, so no row passes through the driver. Each message
carries an id attribute derived from caller-named key columns, so a retried
task republishes the same ids and the subscriber can drop the copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json_out import key_fingerprint, row_json
from landfall.sources.broker import HEADERS, headers_as_attributes

MAX_BATCH = 10


class TopicClient(Protocol):
    def publish(self, topic: str, messages: list[tuple[bytes, dict[str, str]]]) -> None: ...


def rows_as_messages(df: DataFrame, key_columns: Sequence[str] = ("run_id", "id"),
                     id_attribute: str = "message_key") -> DataFrame:
    """``payload`` (UTF-8 JSON of the row's non-NULL columns) and ``attributes``
    (the id attribute only) for every row."""
    return df.select(
        F.encode(row_json(df.columns), "UTF-8").alias("payload"),
        F.create_map(F.lit(id_attribute), key_fingerprint(key_columns)).alias("attributes"),
    )


def position_id(topic: Column, partition: Column, offset: Column) -> Column:
    """A retry-safe message id from a broker record's position."""
    return F.concat_ws("/", topic, partition.cast("string"), offset.cast("string"))


def records_as_messages(records: DataFrame, id_attribute: str = "message_key") -> DataFrame:
    """Broker records with a value as messages: the value bytes unchanged, headers
    as attributes (last repeated key wins) plus the position-derived id."""
    live = records.where(F.col("value").isNotNull())
    position = position_id(F.col("topic"), F.col("partition"), F.col("offset")).cast("binary")
    headers = F.concat(
        F.coalesce(F.col("headers"), F.array().cast(HEADERS)),
        F.array(F.struct(F.lit(id_attribute).alias("key"), position.alias("value"))),
    )
    return live.select(F.col("value").alias("payload"), headers_as_attributes(headers).alias("attributes"))


def publish(messages: DataFrame, topic: str, client_factory: Callable[[], TopicClient],
            max_batch: int = MAX_BATCH) -> None:
    """Hand every message (``payload``, ``attributes``) to a client on the executors,
    at most ``max_batch`` at a time. At least once: a retried task publishes its
    partition again with the same ids."""
    if max_batch < 1:
        raise ValueError("max_batch must be at least 1")

    def send(batches):
        yield pa.record_batch({"sent": [send_messages(batches, topic, client_factory, max_batch)]})

    sent = messages.select("payload", "attributes").mapInArrow(send, "sent long")
    sent.write.format("noop").mode("overwrite").save()


def _values(column: pa.Array) -> list:
    """The column's Python values; NumPy turns it over whole, not value by value."""
    return column.to_numpy(zero_copy_only=False).tolist()


def messages_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, dict[str, str]]]:
    """The rows of Arrow batches as messages; attributes that are NULL are empty."""
    for batch in batches:
        attributes = batch.column("attributes")
        keys, values, ends = _values(attributes.keys), _values(attributes.items), _values(attributes.offsets)
        for payload, start, end in zip(_values(batch.column("payload")), ends, ends[1:]):
            yield bytes(payload), dict(zip(keys[start:end], values[start:end]))


def send_messages(batches: Iterable[pa.RecordBatch], topic: str, client_factory: Callable[[], TopicClient],
                  max_batch: int = MAX_BATCH) -> int:
    """Hand the ``payload`` and ``attributes`` of one task's rows to a new client, at most
    ``max_batch`` per call; return the number of messages sent."""
    client = client_factory()
    messages, sent = messages_of(batches), 0
    while batch := list(islice(messages, max_batch)):
        client.publish(topic, batch)
        sent += len(batch)
    close = getattr(client, "close", None)
    if close:
        close()
    return sent
