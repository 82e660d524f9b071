"""Keeping a keyed table current from a stream of changes, with each key's history held as state.

A micro-batch touches only the state of the keys that it changes: neither the
table nor the log of earlier changes is read again. Changes that arrive in
sequence are applied to the key's present row. One that arrives late takes its
place in the sequence: the key's row is then built anew from its first row and
all its changes. Values are carried as text, so that every one of them comes
back exactly; their meaning doesn't matter to the order of changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from landfall.operators.mutations import REASON_KEY_ABSENT, REASON_KEY_EXISTS, KeyedTable, static_reason
from landfall.streaming.batches import path_exists, with_trigger

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
OUTCOME = "key string, seq long, op string, reason string, row boolean, there boolean, vals array<string>"

Values = list[str | None] | None  # a row's writable columns; None where there is no row


def apply_change(row: Values, op: str, named: Iterable[int], values: list[str | None]) -> tuple[Values, str | None]:
    """The row after one valid change that writes the columns at ``named``, and why it is rejected, if it is."""
    if op == "insert" and row is not None:
        return row, REASON_KEY_EXISTS
    if op == "update" and row is None:
        return row, REASON_KEY_ABSENT
    if op == "delete":
        return None, None
    keeps = row is not None and op in ("update", "insert_or_update")
    after = list(row) if keeps else [None] * len(values)
    for k in named:
        after[k] = values[k]
    return after, None


class KeyHistory(StatefulProcessor):
    """State of a key: its row before all changes and, once it has changes, these and its present row with the last one's number.

    Every access to the state is a message to Spark, so none is made that the number of the last change can spare.
    """

    def init(self, handle) -> None:
        self.first = handle.getValueState("first", "vals array<string>")
        self.present = handle.getValueState("present", "seq long, there boolean, vals array<string>")
        self.changes = handle.getMapState("changes", "seq long", "op string, named array<int>, vals array<string>")

    def handleInitialState(self, key, row, timers) -> None:
        self.first.update((list(row.vals),))

    def handleInputRows(self, key, rows, timers) -> Iterator[Row]:
        (key,) = key
        outcome = lambda **known: Row(**({"key": key, "seq": None, "op": None, "reason": None, "row": False, "there": None, "vals": None} | known))
        present, fresh = self.present.get(), {}
        last = present[0] if present else None
        for r in rows:
            if r.reason is not None:
                yield outcome(seq=r.seq, op=r.op, reason=r.reason)
            elif r.seq not in fresh and (last is None or r.seq > last or not self.changes.containsKey((r.seq,))):
                fresh[r.seq] = (r.op, list(r.named), list(r.vals))
        if not fresh:
            return
        for seq, change in fresh.items():
            self.changes.updateValue((seq,), change)
        if last is not None and min(fresh) > last:
            _, there, values = present
            row = list(values) if there else None
        else:  # the first changes, or one that came late
            if last is not None:
                fresh = {seq: tuple(change) for (seq,), change in self.changes.iterator()}
            first = self.first.get()
            row = list(first[0]) if first else None
        for seq in sorted(fresh):
            row, reason = apply_change(row, *fresh[seq])
            yield outcome(seq=seq, op=fresh[seq][0], reason=reason)
        self.present.update((max(seq, last or seq), row is not None, row or []))
        yield outcome(row=True, there=row is not None, vals=row)

    def close(self) -> None:
        pass


def _as_text(column: str, kind: T.DataType) -> Column:
    value = F.unix_micros(column) if isinstance(kind, T.TimestampType) else F.col(column)
    return value.cast("string")


def _from_text(text: Column, kind: T.DataType) -> Column:
    return F.timestamp_micros(text.cast("long")) if isinstance(kind, T.TimestampType) else text.cast(kind)


def apply_mutation_stream(changes: DataFrame, base: DataFrame, spec: KeyedTable, table_root: str,
                          checkpoint: str, *, available_now: bool = False,
                          processing_time: str | None = None) -> StreamingQuery:
    """Apply a stream of changes to the keyed table ``base``, writing only the rows that a micro-batch changes.

    ``base`` is read once, when the stream first starts, and stored as batch
    -1. Changed rows, deletions marked, go to ``{table_root}/rows/batch_id=N``, and
    what became of each change to ``{table_root}/outcomes/batch_id=N``; a repeated
    micro-batch overwrites its own. Read the results with :func:`latest_version`
    and :func:`latest_rejected`. Needs the RocksDB state store.
    """
    spark = changes.sparkSession
    if spark.conf.get(PROVIDER) != ROCKSDB:
        raise ValueError(f"set {PROVIDER} to {ROCKSDB}: keyed state needs it")
    root = table_root.rstrip("/")
    kinds = {c: base.schema[c].dataType for c in spec.writable}
    vals = F.array(*(_as_text(c, kind) for c, kind in kinds.items())).alias("vals")
    named = F.filter(F.array(*(F.when(F.array_contains("_set", c), F.lit(k)) for k, c in enumerate(kinds))), lambda k: k.isNotNull())
    own = changes.where(F.col("_table") == spec.name).withColumn("_reason", static_reason(spec))
    # Changes that no table accepts need no state; they are spread over made-up keys.
    key = F.when(F.col("_reason").isNull(), F.col(spec.key)).otherwise(F.concat(F.lit("rejected "), F.pmod("_seq", F.lit(997)).cast("string")))
    rows = own.select(key.alias("key"), F.col("_seq").alias("seq"), F.col("_op").alias("op"), F.col("_reason").alias("reason"), named.alias("named"), vals)
    start = base.where(F.col(spec.key).isNotNull()).select(F.col(spec.key).alias("key"), vals).groupBy("key")
    outcomes = rows.groupBy("key").transformWithState(KeyHistory(), OUTCOME, "Update", "None", start)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not path_exists(batch.sparkSession, f"{root}/rows/batch_id=-1"):
            base.select(*spec.columns, F.lit(False).alias("_deleted")).write.mode("overwrite").parquet(f"{root}/rows/batch_id=-1")
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            values = (_from_text(F.col("vals")[k], kind).alias(c) for k, (c, kind) in enumerate(kinds.items()))
            changed = batch.where("row").select(F.col("key").alias(spec.key), *values, (~F.col("there")).alias("_deleted"))
            changed.select(*spec.columns, "_deleted").write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")
            batch.where("NOT row").select("seq", "op", "key", "reason").write.mode("overwrite").parquet(f"{root}/outcomes/batch_id={batch_id}")
        finally:
            batch.unpersist()

    w = outcomes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(w, available_now, processing_time).start()


def latest_version(spark: SparkSession, table_root: str, key: str = "id") -> DataFrame:
    """The keyed table as the last micro-batch of :func:`apply_mutation_stream` left it."""
    rows = spark.read.parquet(f"{table_root.rstrip('/')}/rows")
    columns = [c for c in rows.columns if c not in ("batch_id", "_deleted")]
    last = rows.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns, "_deleted"), "batch_id").alias("row"))
    return last.where(~F.col("row._deleted")).select(*[f"row.{c}" for c in columns])


def latest_rejected(spark: SparkSession, table_root: str) -> DataFrame:
    """All changes that stand rejected, each once: _seq, _op, reason. A late change can still overturn some."""
    outcomes = spark.read.parquet(f"{table_root.rstrip('/')}/outcomes")
    last = outcomes.groupBy(F.col("seq").alias("_seq")).agg(F.max_by(F.struct("op", "reason"), "batch_id").alias("last"))
    return last.where("last.reason IS NOT NULL").select("_seq", F.col("last.op").alias("_op"), "last.reason")
