"""Applying a keyed change log to a keyed table, without MERGE and without
collecting any key's changes into one place.

A change names a target table, an operation, a sequence number ``_seq``, the
key ``id``, the columns it writes (``_set``) and their values. Per key, valid
changes apply in ascending order:

=================  ===========================  ===========================
operation          key exists                   key absent
=================  ===========================  ===========================
insert             rejected                     row built from ``_set``
update             ``_set`` columns written     rejected
insert_or_update   ``_set`` columns written     row built from ``_set``
replace            row built from ``_set``      row built from ``_set``
delete             row removed                  nothing
=================  ===========================  ===========================

"Row built from ``_set``" means the set columns take their values and all
others become NULL. Changes are also rejected, without effect, for an unknown
operation, a NULL or over-long key, a NULL ``_set`` or one naming a column
that is not writable, and a written value over the column's length limit.

The fold is computed set-wise. Whether a key exists before a change depends
only on the latest insert, insert_or_update, replace or delete before it (an
insert leaves the key existing whether or not it was rejected), so existence
is a running maximum of ``(order, exists)`` over setting changes, computed by
:func:`landfall.operators.sequence.running_max`, which splits hot keys across
tasks. Once each change is known to be accepted, the final value of every
column is the value of the last accepted change writing it: a max over
``(order, value)`` that Spark aggregates partially on the map side. Keys that
no valid change touches pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.temporal import utc_date
from landfall.operators.sequence import DEFAULT_CHUNK, chunk_of, running_max, running_maxes

OPERATIONS = ("insert", "update", "insert_or_update", "replace", "delete")
SETTERS = ("insert", "insert_or_update", "replace", "delete")

# Rejection reasons, one wording per cause.
REASON_UNKNOWN_TABLE = "unknown target table"
REASON_BAD_OP = "unknown operation"
REASON_BAD_ID = "key is NULL or too long"
REASON_BAD_SET = "set columns missing or not writable"
REASON_TOO_LONG = "value exceeds column length"
REASON_KEY_EXISTS = "insert on existing key"
REASON_KEY_ABSENT = "update on absent key"
STATIC_REASONS = (REASON_BAD_OP, REASON_BAD_ID, REASON_BAD_SET, REASON_TOO_LONG)  # whatever the table holds


@dataclass(frozen=True)
class KeyedTable:
    """A keyed target: its name in the change log, key and columns, and text length limits."""

    name: str
    columns: tuple[str, ...]
    key: str = "id"
    key_limit: int = 40
    limits: dict[str, int] = field(default_factory=dict)

    @property
    def writable(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c != self.key)


LEDGER = KeyedTable(
    "ledger", ("id", "account_id", "amount", "insertion_timestamp", "effective_timestamp"),
    limits={"account_id": 40},
)
TRANSACTIONS = KeyedTable(
    "transactions", ("id", "asset", "amount", "insertion_timestamp", "effective_timestamp"),
    limits={"asset": 1000},
)
KEYED_TABLES = {t.name: t for t in (LEDGER, TRANSACTIONS)}


class RejectedChangesError(ValueError):
    """Raised by a strict apply when any change is rejected."""


def static_reason(spec: KeyedTable) -> Column:
    """Why a change of ``spec``'s table is invalid whatever the table holds, or NULL."""
    op, key, cols = F.col("_op"), F.col(spec.key), F.col("_set")
    writable = F.array(*[F.lit(c) for c in spec.writable])
    bad_set = cols.isNull() | F.exists(cols, lambda c: c.isNull() | ~F.array_contains(writable, c))
    too_long = F.lit(False)
    for c, limit in spec.limits.items():
        too_long = too_long | (F.array_contains(cols, c) & (F.length(F.col(c)) > limit))
    return (
        F.when(~F.coalesce(op.isin(*OPERATIONS), F.lit(False)), F.lit(REASON_BAD_OP))
        .when(key.isNull() | (F.length(key) > spec.key_limit), F.lit(REASON_BAD_ID))
        .when(bad_set, F.lit(REASON_BAD_SET))
        .when(F.coalesce(too_long, F.lit(False)), F.lit(REASON_TOO_LONG))
    )


def table_changes(mutations: DataFrame, spec: KeyedTable) -> DataFrame:
    """The changes whose ``_table`` is exactly ``spec.name``, copies once, with ``_static_reason``.

    Copies share ``_seq``, so one shuffle on ``_seq`` (unique, hence never
    skewed) removes them.
    """
    cols = ["_table", "_op", "_seq", "_set", *spec.columns]
    extra = [c for c in ("emitted_at",) if c in mutations.columns]
    ch = mutations.where(F.col("_table") == spec.name).select(*cols, *extra).dropDuplicates(["_seq"])
    return ch.withColumn("_static_reason", static_reason(spec))


def fold_changes(base: DataFrame, changes: DataFrame, spec: KeyedTable, phase: Column, chunk: int) -> tuple[DataFrame, DataFrame]:
    """Events of touched keys (base rows first, then valid changes) with acceptance.

    ``phase`` orders changes before ``_seq`` (0 is reserved for the base row).
    Returns (events, untouched base rows).
    """
    k = spec.key
    valid = changes.where(F.col("_static_reason").isNull()).withColumn("_phase", phase)
    touched = valid.select(k).distinct()
    base_touched = base.join(touched, k, "left_semi")
    base_untouched = base.join(touched, k, "left_anti")

    base_events = base_touched.select(
        *[F.col(c) for c in spec.columns],
        F.lit("base").alias("_op"), F.lit(0).cast("long").alias("_seq"),
        F.lit(None).cast("array<string>").alias("_set"), F.lit(0).cast("long").alias("_phase"),
    )
    change_events = valid.select(*spec.columns, "_op", "_seq", "_set", F.col("_phase").cast("long"))
    events = base_events.unionByName(change_events)

    op = F.col("_op")
    setter = op.isin("base", *SETTERS)
    setter_state = F.when(setter, F.struct("_phase", "_seq", (op != "delete").alias("exists")))
    events = running_max(
        events, [k], ["_phase", "_seq"], setter_state, "_prior_setter",
        [F.col("_phase"), chunk_of("_seq", chunk)], keys_not_null=True,
    )
    exists_before = F.coalesce(F.col("_prior_setter.exists"), F.lit(False))
    reason = (
        F.when((op == "insert") & exists_before, F.lit(REASON_KEY_EXISTS))
        .when((op == "update") & ~exists_before, F.lit(REASON_KEY_ABSENT))
    )
    full_write = reason.isNull() & (
        op.isin("base", "insert", "replace") | ((op == "insert_or_update") & ~exists_before)
    )
    partial_write = reason.isNull() & (op.isin("update") | ((op == "insert_or_update") & exists_before))
    events = events.select(
        "*", exists_before.alias("_exists_before"), reason.alias("_reason"),
        full_write.alias("_full_write"), partial_write.alias("_partial_write"),
    ).drop("_prior_setter")
    return events, base_untouched


def _writes(spec: KeyedTable, c: str) -> Column:
    """For column ``c``: the (order, value) an event writes, or NULL when it leaves ``c`` alone."""
    in_set = F.coalesce(F.array_contains(F.col("_set"), c), F.lit(False))
    value = F.when((F.col("_op") == "base") | in_set, F.col(c))
    writes = F.col("_full_write") | (F.col("_partial_write") & in_set)
    return F.when(writes, F.struct("_phase", "_seq", value.alias("v")))


def _final_rows(events: DataFrame, spec: KeyedTable, group: list[str], *more: Column) -> DataFrame:
    """Per ``group`` key: last setting state, the last written value of every column, and ``more`` aggregates."""
    op = F.col("_op")
    setter = op.isin("base", *SETTERS)
    aggs = [
        F.max(F.when(setter, F.struct("_phase", "_seq", (op != "delete").alias("exists")))).alias("_state"),
    ]
    aggs += [F.max(_writes(spec, c)).alias(f"_w_{c}") for c in spec.writable]
    return events.groupBy(*group).agg(*aggs, *more)


def table_after(events: DataFrame, untouched: DataFrame, spec: KeyedTable) -> DataFrame:
    """The whole table after all events."""
    final = _final_rows(events, spec, [spec.key]).where(F.col("_state.exists"))
    return untouched.unionByName(final.select(spec.key, *[F.col(f"_w_{c}.v").alias(c) for c in spec.writable]))


@dataclass
class ApplyResult:
    """The new table, the rejected changes, and the per-change events both derive from.

    Persisting ``events`` lets a caller write ``table`` and ``rejected`` from
    one evaluation of the fold.
    """

    table: DataFrame
    rejected: DataFrame
    events: DataFrame


def rejected_changes(changes: DataFrame, events: DataFrame) -> DataFrame:
    """Changes rejected statically or by the state they met, with a reason."""
    static = changes.where(F.col("_static_reason").isNotNull()).select(
        "_seq", "_table", "_op", "id", F.col("_static_reason").alias("reason"))
    dynamic = events.where(F.col("_reason").isNotNull()).select(
        "_seq", F.lit(None).cast("string").alias("_table"), "_op", "id", F.col("_reason").alias("reason"))
    return static.unionByName(dynamic)


def apply_changes(
    base: DataFrame,
    mutations: DataFrame,
    spec: KeyedTable,
    *,
    on_error: str = "route",
    chunk: int = DEFAULT_CHUNK,
) -> ApplyResult:
    """The keyed table after applying the change log's changes for ``spec``.

    ``on_error="fail"`` raises :class:`RejectedChangesError` when any change is
    rejected; nothing is returned or written then. ``chunk`` bounds the number
    of sequence numbers one window task sees per key.
    """
    changes = table_changes(mutations, spec)
    events, untouched = fold_changes(base.select(*spec.columns), changes, spec, F.lit(1), chunk)
    rejected = rejected_changes(changes, events).withColumn("_table", F.lit(spec.name))
    if on_error == "fail":
        first = rejected.limit(1).collect()
        if first:
            raise RejectedChangesError(f"rejected change {first[0].asDict()}; table left unchanged")
    elif on_error != "route":
        raise ValueError("on_error must be 'fail' or 'route'")
    return ApplyResult(table_after(events, untouched, spec), rejected, events)


def net_changes(base: DataFrame, mutations: DataFrame, spec: KeyedTable, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One change per key whose row the log changes in the end: the key, ``_op``, ``_set`` and the set columns' values.

    ``_op`` is ``delete`` or ``insert_or_update``, and ``_set`` names the columns
    that end up different (all of them for a new key). As no key occurs twice
    and both operations may be repeated, a store reaches the same end state in
    whatever order and however often it gets these changes.
    """
    changes = table_changes(mutations, spec)
    events, _ = fold_changes(base.select(*spec.columns), changes, spec, F.lit(1), chunk)
    before = F.max(F.when(F.col("_op") == "base", F.struct(*spec.writable))).alias("_before")
    ends = _final_rows(events, spec, [spec.key], before)
    there, was_there = F.col("_state.exists"), F.col("_before").isNotNull()
    changed = F.filter(F.array(*(F.when(~was_there | ~F.col(f"_w_{c}.v").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in spec.writable)),
                       lambda c: c.isNotNull())
    named = ends.select(spec.key, F.when(there, F.lit("insert_or_update")).otherwise(F.lit("delete")).alias("_op"),
                        F.when(there, changed).otherwise(F.array().cast("array<string>")).alias("_set"),
                        was_there.alias("_was_there"), *(F.col(f"_w_{c}.v").alias(c) for c in spec.writable))
    differs = F.when(F.col("_op") == "delete", F.col("_was_there")).otherwise(F.size("_set") > 0)
    return named.where(differs).select(
        spec.key, "_op", "_set", *(F.when(F.array_contains("_set", c), F.col(c)).alias(c) for c in spec.writable))


def daily_snapshots(base: DataFrame, mutations: DataFrame, spec: KeyedTable,
                    amount: str = "amount", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Roll the table forward one UTC day of ``emitted_at`` at a time.

    Per day: rows and summed ``amount`` of the table after that day's changes,
    and the numbers of that day's applied and rejected changes. Changes apply
    in (emission day, ``_seq``) order, so a late change applies on the day it
    was emitted. Untouched keys contribute their base values on every day;
    each touched key contributes the difference between its state after a day
    and its state before, and the day totals are running sums over days.
    """
    k = spec.key
    changes = table_changes(mutations, spec).withColumn("_day", utc_date(F.col("emitted_at")))
    day_index = F.unix_date(F.col("_day")).cast("long") + F.lit(1 << 32)
    events, untouched = fold_changes(base.select(*spec.columns), changes, spec, day_index, chunk)
    events = events.withColumn(
        "_day", F.when(F.col("_op") == "base", F.lit(None).cast("date"))
        .otherwise(F.date_from_unix_date((F.col("_phase") - F.lit(1 << 32)).cast("int")))
    )

    # State of each touched key after each of its days (and after the base).
    per_day = _final_rows(events, spec, [k, "_day"]).select(
        k, "_day", "_state", F.col(f"_w_{amount}").alias("_w_amount"))
    # Carry the latest state and amount write from earlier days; a key has at
    # most one row per day, so this window is bounded by the number of days.
    w = Window.partitionBy(k).orderBy(F.col("_day").asc_nulls_first())
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_day.select(
        k, "_day",
        F.max("_state").over(upto).alias("_state"),
        F.max("_w_amount").over(upto).alias("_w_amount"),
    )
    contrib_rows = F.when(F.coalesce(F.col("_state.exists"), F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    contrib_amount = F.when(F.coalesce(F.col("_state.exists"), F.lit(False)),
                            F.coalesce(F.col("_w_amount.v"), F.lit(0))).otherwise(F.lit(0))
    per_day = per_day.select(k, "_day", contrib_rows.cast("long").alias("_r"), contrib_amount.cast("long").alias("_a"))
    deltas = per_day.select(
        "_day",
        (F.col("_r") - F.coalesce(F.lag("_r").over(w), F.lit(0))).alias("_dr"),
        (F.col("_a") - F.coalesce(F.lag("_a").over(w), F.lit(0))).alias("_da"),
    )
    # The base row of a touched key is its own NULL-day row; untouched keys
    # appear only in the base totals.
    base_totals = untouched.agg(
        F.count(F.lit(1)).alias("_r"), F.coalesce(F.sum(amount), F.lit(0)).alias("_a"))

    day_deltas = deltas.groupBy("_day").agg(F.sum("_dr").alias("_dr"), F.sum("_da").alias("_da"))

    # Static rejections come from the changes, valid changes from the events.
    counted = changes.where(F.col("_static_reason").isNotNull()).select("_day", F.lit(True).alias("_bad")).unionByName(
        events.where(F.col("_op") != "base").select("_day", F.col("_reason").isNotNull().alias("_bad")))
    day_counts = counted.groupBy("_day").agg(
        F.count_if(~F.col("_bad")).alias("applied"), F.count_if(F.col("_bad")).alias("rejected"))

    span = changes.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("snapshot_date"))

    # Totals before the first day: untouched keys plus the base rows of touched
    # ones, as one scalar subquery.
    start = base_totals.unionByName(
        day_deltas.where(F.col("_day").isNull()).select(F.col("_dr").alias("_r"), F.col("_da").alias("_a"))
    ).agg(F.struct(F.coalesce(F.sum("_r"), F.lit(0)).alias("_r"),
                   F.coalesce(F.sum("_a"), F.lit(0)).alias("_a")).alias("s")).scalar()
    start_rows, start_amount = start["_r"], start["_a"]

    table = (
        days.join(day_deltas, days["snapshot_date"] == day_deltas["_day"], "left")
        .join(day_counts, days["snapshot_date"] == day_counts["_day"], "left")
        .select("snapshot_date", "_dr", "_da", "applied", "rejected")
    )
    # One row per calendar day: the running sum is over days, not over changes.
    running = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    table = table.select(
        "snapshot_date",
        (start_rows + F.sum(F.coalesce("_dr", F.lit(0))).over(running)).cast("long").alias("rows"),
        (start_amount + F.sum(F.coalesce("_da", F.lit(0))).over(running)).cast("long").alias("total_amount"),
        F.coalesce("applied", F.lit(0)).cast("long").alias("applied"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )
    return table


def change_history(base: DataFrame, mutations: DataFrame, spec: KeyedTable, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every change of ``spec``'s table with the row as it stood right after it.

    One row per distinct change: ``_seq``, ``_op``, the key, ``applied``
    (false for a rejected change), ``reason``, ``exists_after`` and the value
    of every column after the change (NULL when the row does not exist). The
    state after a change is, per column, the last write up to and including
    it, so the whole history comes from one chunked running maximum.
    """
    changes = table_changes(mutations, spec)
    events, _ = fold_changes(base.select(*spec.columns), changes, spec, F.lit(1), chunk)
    op = F.col("_op")
    setter = op.isin("base", *SETTERS)
    values = {"_state": F.when(setter, F.struct("_phase", "_seq", (op != "delete").alias("exists")))}
    values.update({f"_w_{c}": _writes(spec, c) for c in spec.writable})
    after = running_maxes(events, [spec.key], ["_phase", "_seq"], values,
                          [F.col("_phase"), chunk_of("_seq", chunk)], inclusive=True, keys_not_null=True)
    exists = F.coalesce(F.col("_state.exists"), F.lit(False))
    history = after.where(op != "base").select(
        "_seq", "_op", spec.key, F.col("_reason").isNull().alias("applied"), F.col("_reason").alias("reason"),
        exists.alias("exists_after"),
        *[F.when(exists, F.col(f"_w_{c}.v")).alias(c) for c in spec.writable],
    )
    static = changes.where(F.col("_static_reason").isNotNull()).select(
        "_seq", "_op", spec.key, F.lit(False).alias("applied"), F.col("_static_reason").alias("reason"),
        F.lit(None).cast("boolean").alias("exists_after"),
        *[F.lit(None).cast(base.schema[c].dataType).alias(c) for c in spec.writable],
    )
    return history.unionByName(static)
