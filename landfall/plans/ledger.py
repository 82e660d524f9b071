"""Jobs over the keyed tables and their change log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.payloads import utf8_text
from landfall.functions.temporal import iso_date, utc_date, week_start
from landfall.operators.mutations import (
    KEYED_TABLES,
    LEDGER,
    REASON_UNKNOWN_TABLE,
    TRANSACTIONS,
    ApplyResult,
    apply_changes,
    change_history,
    daily_snapshots,
    net_changes,
    table_changes,
)
from landfall.operators.order import in_order
from landfall.operators.sequence import DEFAULT_CHUNK
from landfall.sinks.versions import write_next_version, write_version
from landfall.sources.tables import read_table

# Where each keyed table is stored.
STORED_AS = {"ledger": "ledger", "transactions": "asset_txns"}

DEFAULT_AS_OF = datetime(2024, 2, 15, tzinfo=timezone.utc)


def _base(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    spec = KEYED_TABLES[name]
    return read_table(spark, tables_dir, STORED_AS[name]).select(*spec.columns)


def _mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_mutations")


def apply_ledger_mutations(spark: SparkSession, tables_dir: str, on_error: str = "route",
                           chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The ledger after its changes in the log are applied."""
    return apply_changes(_base(spark, tables_dir, "ledger"), _mutations(spark, tables_dir), LEDGER,
                         on_error=on_error, chunk=chunk).table


def apply_txn_mutations(spark: SparkSession, tables_dir: str, on_error: str = "route",
                        chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The transactions table after its changes in the log are applied."""
    return apply_changes(_base(spark, tables_dir, "transactions"), _mutations(spark, tables_dir),
                         TRANSACTIONS, on_error=on_error, chunk=chunk).table


def rejected_mutations(spark: SparkSession, tables_dir: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every distinct change that no keyed table accepts, with a reason."""
    muts = _mutations(spark, tables_dir)
    unknown = (
        muts.where(~F.coalesce(F.col("_table").isin(*KEYED_TABLES), F.lit(False)))
        .dropDuplicates(["_seq"])
        .select("_seq", "_table", "_op", "id", F.lit(REASON_UNKNOWN_TABLE).alias("reason"))
    )
    out = unknown
    for name, spec in KEYED_TABLES.items():
        res = apply_changes(_base(spark, tables_dir, name), muts, spec, chunk=chunk)
        out = out.unionByName(res.rejected)
    return out


def ledger_as_of(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_AS_OF,
                 chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The ledger as it stood at ``cutoff``: only changes emitted before it apply."""
    muts = _mutations(spark, tables_dir).where(F.col("emitted_at") < F.lit(cutoff))
    return apply_changes(_base(spark, tables_dir, "ledger"), muts, LEDGER, chunk=chunk).table


def ledger_change_history(spark: SparkSession, tables_dir: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every ledger change of the log with whether it applied and the row right after it."""
    return change_history(_base(spark, tables_dir, "ledger"), _mutations(spark, tables_dir), LEDGER, chunk=chunk)


def daily_ledger_snapshots(spark: SparkSession, tables_dir: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per UTC day of emission: the ledger's size and total after that day, and the day's applied and rejected changes."""
    return daily_snapshots(_base(spark, tables_dir, "ledger"), _mutations(spark, tables_dir), LEDGER, chunk=chunk)


def ledger_balances(spark: SparkSession, tables_dir: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per account: entries and summed amount of the ledger after its changes."""
    ledger = apply_ledger_mutations(spark, tables_dir, chunk=chunk)
    return ledger.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("balance"))


def weekly_ledger_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC week of effect: entries and summed amount."""
    ledger = _base(spark, tables_dir, "ledger")
    return ledger.groupBy("account_id", week_start(F.col("effective_timestamp")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total_amount"))


def format_iso_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger entry's effective date as ``yyyy-MM-dd`` of its UTC calendar date."""
    ledger = _base(spark, tables_dir, "ledger")
    return ledger.select("id", iso_date(utc_date(F.col("effective_timestamp"))).alias("effective_date"))


def ledger_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's distinct changes with their static validity."""
    return table_changes(_mutations(spark, tables_dir), LEDGER)


# Reference SQL (DuckDB, tables as views under their names) for the jobs that
# read the ledger as given.
WEEKLY_LEDGER_AMOUNTS_SQL = """
SELECT account_id, CAST(date_trunc('week', timezone('UTC', effective_timestamp)) AS DATE) AS week_start,
  count(*) AS entries, CAST(sum(amount) AS BIGINT) AS total_amount
FROM ledger GROUP BY ALL
"""

ISO_DATES_SQL = """
SELECT id, strftime(CAST(timezone('UTC', effective_timestamp) AS DATE), '%Y-%m-%d') AS effective_date FROM ledger
"""


def store_applied_changes(spark: SparkSession, tables_dir: str, name: str, out_root: str,
                          on_error: str = "route", chunk: int = DEFAULT_CHUNK) -> int:
    """Apply the change log to keyed table ``name`` and store the result as its next version.

    The rejected changes go to ``{out_root}/rejected/v=N`` beside
    ``{out_root}/table/v=N``. With ``on_error="fail"`` a rejected change raises
    before anything is written, so the stored table stays as it was.
    """
    spec = KEYED_TABLES[name]
    res = apply_changes(_base(spark, tables_dir, name), _mutations(spark, tables_dir), spec,
                        on_error=on_error, chunk=chunk)
    return store_result(res, out_root)


def store_result(res: ApplyResult, out_root: str) -> int:
    """Store an applied log's table and rejected changes as the next version below ``out_root``."""
    res.events.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        version = write_next_version(res.table, f"{out_root.rstrip('/')}/table")
        write_version(res.rejected, f"{out_root.rstrip('/')}/rejected", version)
    finally:
        res.events.unpersist()
    return version


def ledger_net_changes(spark: SparkSession, tables_dir: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The change log as one net change per ledger key, for a store that takes changes in any order."""
    return net_changes(_base(spark, tables_dir, "ledger"), _mutations(spark, tables_dir), LEDGER, chunk)


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's entries in order of effect, numbered, with the balance after each."""
    order = [F.col("effective_timestamp").asc_nulls_last(), F.col("id").asc_nulls_last()]
    keep = {c: F.col(c) for c in ("id", "effective_timestamp", "amount")}
    return in_order(_base(spark, tables_dir, "ledger"), ["account_id"], order, keep=keep, place="entry_no",
                    sums={"balance": F.col("amount")}).select("account_id", "entry_no", "id", "effective_timestamp", "amount", "balance")


def balance_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which an account's reported closing balance lacked entries that were booked later, and their sum.

    An entry is missing from the day it takes effect until the day before it is
    booked (UTC). Amounts are summed up by account and day first; what is left
    per account is at most one row a day.
    """
    day = lambda c: utc_date(F.col(c))
    late = _base(spark, tables_dir, "ledger").where("amount IS NOT NULL").select(
        "account_id", "amount", day("effective_timestamp").alias("due"), day("insertion_timestamp").alias("booked")).where("booked > due")
    changes = late.select("account_id", F.inline(F.array(
        F.struct(F.col("due").alias("first_day"), F.col("amount").alias("change")),
        F.struct(F.col("booked").alias("first_day"), (-F.col("amount")).alias("change")))))
    changes = changes.groupBy("account_id", "first_day").agg(F.sum("change").alias("change")).where("change <> 0")
    days = Window.partitionBy("account_id").orderBy("first_day")
    periods = changes.select("account_id", "first_day", F.date_sub(F.lead("first_day").over(days), 1).alias("last_day"),
                             F.sum("change").over(days).alias("correction"))
    return periods.where("correction <> 0")


def with_balances(records: DataFrame, entries: DataFrame) -> DataFrame:
    """``records`` (topic, partition, offset, timestamp, account_id) with the entries of their account in effect by then.

    Records and ledger rows are merged by account and time, and running sums
    are carried over from the one to the other, so no record meets each of its
    account's entries. An entry at the very time of a record counts.
    """
    columns = ("topic", "partition", "offset")
    booked = entries.where("effective_timestamp IS NOT NULL AND account_id IS NOT NULL").select(
        "account_id", F.col("effective_timestamp").alias("timestamp"), "amount", F.lit(1).alias("entry"))
    known = records.where("account_id IS NOT NULL")
    merged = booked.unionByName(known, allowMissingColumns=True)
    order = [F.col("timestamp"), F.col("entry").desc_nulls_last()]
    keep = {c: F.col(c) for c in (*columns, "timestamp")}
    summed = in_order(merged, ["account_id"], order, keep=keep, place="place", sums={"entries": F.col("entry"), "balance": F.col("amount")})
    result = summed.where("topic IS NOT NULL").unionByName(records.where("account_id IS NULL"), allowMissingColumns=True)
    return result.select(*columns, "timestamp", "account_id", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"), "balance")


def records_with_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct broker record with its account's balance at the time of the record."""
    records = read_table(spark, tables_dir, "broker_records").select("topic", "partition", "offset", "timestamp", utf8_text(F.col("key")).alias("account_id"))
    return with_balances(records.dropDuplicates(["topic", "partition", "offset"]), _base(spark, tables_dir, "ledger"))


# Reference SQL (DuckDB): places and sums over each account's entries.
ACCOUNT_STATEMENTS_SQL = """
SELECT account_id, row_number() OVER w AS entry_no, id, effective_timestamp, amount, CAST(sum(amount) OVER w AS BIGINT) AS balance
FROM ledger WINDOW w AS (PARTITION BY account_id ORDER BY effective_timestamp NULLS LAST, id NULLS LAST ROWS UNBOUNDED PRECEDING)
"""

# Reference SQL (DuckDB): every record joined to all entries of its account up to its time.
RECORDS_WITH_BALANCE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", CAST(decode(key) AS VARCHAR) AS account_id FROM broker_records)
SELECT topic, "partition", "offset", "timestamp", r.account_id, count(l.effective_timestamp) AS entries, CAST(sum(l.amount) AS BIGINT) AS balance
FROM r LEFT JOIN ledger l ON l.account_id = r.account_id AND l.effective_timestamp <= r."timestamp" GROUP BY ALL
"""

# Reference SQL (DuckDB): every late entry on each day that lacks it, and runs of days with the same sum.
BALANCE_CORRECTIONS_SQL = """
WITH late AS (
  SELECT account_id, amount, CAST(timezone('UTC', effective_timestamp) AS DATE) AS due, CAST(timezone('UTC', insertion_timestamp) AS DATE) AS booked
  FROM ledger WHERE amount IS NOT NULL),
days AS (
  SELECT account_id, day, sum(amount) AS correction
  FROM (SELECT account_id, amount, due + CAST(unnest(range(0, booked - due)) AS INTEGER) AS day FROM late WHERE booked > due) GROUP BY ALL),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY account_id, correction ORDER BY day) AS INTEGER) AS run FROM days WHERE correction <> 0)
SELECT account_id, CAST(min(day) AS DATE) AS first_day, CAST(max(day) AS DATE) AS last_day, CAST(correction AS BIGINT) AS correction
FROM runs GROUP BY account_id, correction, run
"""
