import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from landfall.operators.mutations import LEDGER, TRANSACTIONS, RejectedChangesError, apply_changes
from landfall.plans import ledger as plans
from landfall.schemas import LEDGER as LEDGER_SCHEMA
from landfall.schemas import MUTATION
from tests.mutation_model import apply_sequential, static_reason

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _change(seq, op, key, set_cols=(), **values):
    row = {c.name: None for c in MUTATION.fields}
    row.update(_table="ledger", _op=op, _seq=seq, _set=list(set_cols), id=key, emitted_at=T0, **values)
    return row


@pytest.fixture()
def small_ledger(spark):
    base = spark.createDataFrame(
        [("a", "x", 1, None, None), ("b", "x", 2, None, None), ("c", "y", 3, None, None)], LEDGER_SCHEMA)
    changes = spark.createDataFrame([
        _change(1, "update", "a", ["amount"], amount=10),
        _change(2, "replace", "b", ["amount"], amount=20),
        _change(3, "delete", "c"),
        _change(4, "insert", "d", ["account_id", "amount"], account_id="z", amount=4),
        _change(5, "insert_or_update", "d", ["account_id"], account_id=None),
        _change(6, "insert", "a", ["amount"], amount=99),
        _change(7, "update", "c", ["amount"], amount=99),
        _change(8, "delete", "e"),
        _change(8, "delete", "e"),  # an exact copy counts once
    ], MUTATION)
    return base, changes


@pytest.mark.parametrize("chunk", [1, 2, 1 << 20])
def test_fixture_changes(small_ledger, chunk):
    base, changes = small_ledger
    res = apply_changes(base, changes, LEDGER, chunk=chunk)
    got = sorted((r.id, r.account_id, r.amount) for r in res.table.collect())
    assert got == [("a", "x", 10), ("b", None, 20), ("d", None, 4)]
    assert sorted(r._seq for r in res.rejected.collect()) == [6, 7]


def test_strict_apply_raises(small_ledger):
    base, changes = small_ledger
    with pytest.raises(RejectedChangesError):
        apply_changes(base, changes, LEDGER, on_error="fail")


def _rows(path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(sql.format(path=path))
    names = [c[0] for c in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _naive(r):
    return {k: (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v)
            for k, v in r.items()}


def _key(r, cols):
    return tuple(str(_naive(r)[c]) for c in cols)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("spec,stored", [(LEDGER, "ledger"), (TRANSACTIONS, "asset_txns")])
def test_apply_matches_sequential_model(spark, data_dir, sf, spec, stored):
    folder = os.path.join(data_dir, sf)
    cols = list(spec.columns)
    base = _rows(folder, f"SELECT {','.join(cols)} FROM '{{path}}/{stored}.parquet'")
    changes = _rows(folder, "SELECT DISTINCT ON (_seq) * FROM '{path}/ledger_mutations.parquet' "
                            f"WHERE _table = '{spec.name}' ORDER BY _seq")
    want, rejected = apply_sequential(base, changes, cols, spec.limits)
    job = plans.apply_ledger_mutations if spec is LEDGER else plans.apply_txn_mutations
    got = [r.asDict() for r in job(spark, folder, chunk=3).collect()]
    assert sorted(_key(r, cols) for r in got) == sorted(_key(r, cols) for r in want)
    res = apply_changes(spark.read.parquet(f"{folder}/{stored}.parquet"),
                        spark.read.parquet(f"{folder}/ledger_mutations.parquet"), spec)
    assert sorted(r._seq for r in res.rejected.collect()) == sorted(rejected)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_daily_snapshots_match_model(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    cols = list(LEDGER.columns)
    base = _rows(folder, f"SELECT {','.join(cols)} FROM '{{path}}/ledger.parquet'")
    changes = _rows(folder, "SELECT DISTINCT ON (_seq) * FROM '{path}/ledger_mutations.parquet' "
                            "WHERE _table = 'ledger' ORDER BY _seq")
    for c in changes:
        c["_day"] = c["emitted_at"].astimezone(dt.timezone.utc).date()
    days = sorted({c["_day"] for c in changes})
    state, want = base, {}
    d = days[0]
    while d <= days[-1]:
        todays = sorted((c for c in changes if c["_day"] == d), key=lambda c: c["_seq"])
        state, rej = apply_sequential(state, todays, cols, LEDGER.limits)
        want[d] = (len(state), sum(r["amount"] or 0 for r in state), len(todays) - len(rej), len(rej))
        d += dt.timedelta(days=1)
    got = {r.snapshot_date: (r.rows, r.total_amount, r.applied, r.rejected)
           for r in plans.daily_ledger_snapshots(spark, folder, chunk=4).collect()}
    assert got == want


def test_ledger_as_of_matches_model(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    cols = list(LEDGER.columns)
    base = _rows(folder, f"SELECT {','.join(cols)} FROM '{{path}}/ledger.parquet'")
    changes = _rows(folder, "SELECT DISTINCT ON (_seq) * FROM '{path}/ledger_mutations.parquet' "
                            "WHERE _table = 'ledger' AND emitted_at < TIMESTAMPTZ '2024-02-15 00:00:00+00' "
                            "ORDER BY _seq")
    want, _ = apply_sequential(base, changes, cols, LEDGER.limits)
    got = [r.asDict() for r in plans.ledger_as_of(spark, folder).collect()]
    assert sorted(_key(r, cols) for r in got) == sorted(_key(r, cols) for r in want)


def test_rejected_mutations_cover_every_cause(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rej = plans.rejected_mutations(spark, folder)
    assert rej.count() == rej.select("_seq").distinct().count()
    assert rej.where(F.col("reason").isNull()).count() == 0
    muts = _rows(folder, "SELECT DISTINCT ON (_seq) * FROM '{path}/ledger_mutations.parquet' ORDER BY _seq")
    unknown = {m["_seq"] for m in muts if m["_table"] not in ("ledger", "transactions")}
    statics = {m["_seq"] for m in muts if m["_table"] == "ledger"
               and static_reason(m, LEDGER.writable, LEDGER.limits)}
    got = {r._seq for r in rej.collect()}
    assert unknown <= got and statics <= got


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_change_history_matches_model(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    cols = list(LEDGER.columns)
    base = _rows(folder, f"SELECT {','.join(cols)} FROM '{{path}}/ledger.parquet'")
    changes = _rows(folder, "SELECT DISTINCT ON (_seq) * FROM '{path}/ledger_mutations.parquet' "
                            "WHERE _table = 'ledger' ORDER BY _seq")
    state = {r["id"]: dict(r) for r in base if r["id"] is not None}
    want = {}
    for ch in changes:
        new_rows, rejected = apply_sequential(list(state.values()), [ch], cols, LEDGER.limits)
        state = {r["id"]: r for r in new_rows if r["id"] is not None}
        applied = not rejected
        exists = None if static_reason(ch, LEDGER.writable, LEDGER.limits) else ch["id"] in state
        row = state.get(ch["id"]) if exists else None
        vals = tuple(str(_naive(row)[c]) if row else "None" for c in LEDGER.writable)
        want[ch["_seq"]] = (applied, exists, vals)
    got = {}
    for r in plans.ledger_change_history(spark, folder, chunk=5).collect():
        vals = tuple(str(_naive(r.asDict())[c]) if r.exists_after else "None" for c in LEDGER.writable)
        got[r._seq] = (r.applied, r.exists_after, vals)
    assert got == want
