"""Sending keyed changes to an external store in byte-bounded batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.json_out import row_json

MAX_BATCH_BYTES = 10_240


class KeyedStoreClient(Protocol):
    def apply(self, changes: list[bytes]) -> None: ...


def encoded_changes(changes: DataFrame, key: str = "id", order: str | None = "_seq") -> DataFrame:
    """Changes as JSON bytes, hash-partitioned by key and ordered by ``order`` within each key,
    so that every key's changes reach the store in sequence from a single task.

    Without an ``order`` they stay where they are: changes that may be applied
    in any order need no shuffle, and no key can hold up a task.
    """
    if order is None:
        return changes.select(F.encode(row_json(changes.columns), "UTF-8").alias("change"))
    enc = changes.select(key, order, F.encode(row_json(changes.columns), "UTF-8").alias("change"))
    return enc.repartition(key).sortWithinPartitions(key, order)


def batches_by_bytes(items, max_bytes: int = MAX_BATCH_BYTES):
    """Group an iterator of byte strings into lists whose total size is at most ``max_bytes``.

    An item larger than the limit on its own forms a batch by itself.
    """
    batch, size = [], 0
    for b in items:
        if batch and size + len(b) > max_bytes:
            yield batch
            batch, size = [], 0
        batch.append(b)
        size += len(b)
    if batch:
        yield batch


def send_changes(changes: DataFrame, client_factory: Callable[[], KeyedStoreClient],
                 max_bytes: int = MAX_BATCH_BYTES, key: str = "id", order: str | None = "_seq") -> None:
    """Deliver ``changes`` from the executors in batches of at most ``max_bytes`` bytes."""

    def send_partition(rows):
        client = client_factory()
        for batch in batches_by_bytes((bytes(r["change"]) for r in rows), max_bytes):
            client.apply(batch)
        close = getattr(client, "close", None)
        if close:
            close()

    encoded_changes(changes, key, order).select("change").foreachPartition(send_partition)

