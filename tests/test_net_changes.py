"""Net changes of a log: applied in any order and repeatedly, they give the end state. All rows are made up for the tests."""

import datetime as dt
import os
import random

import duckdb

from landfall.operators.mutations import LEDGER
from landfall.plans import ledger
from landfall.sinks.keyed_store import send_changes
from tests.mutation_model import apply_sequential


def rows_of(folder, table):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    made = con.execute(f"SELECT * FROM '{folder}/{table}.parquet'")
    names = [c[0] for c in made.description]
    return [dict(zip(names, r)) for r in made.fetchall()]


def comparable(rows):
    plain = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    return sorted(repr([plain(r[c]) for c in LEDGER.columns]) for r in rows)


def test_any_order_and_repeats_give_the_end_state(spark, data_dir):
    rng = random.Random(1)
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, sf)
        start = rows_of(folder, "ledger")
        log = {r["_seq"]: r for r in rows_of(folder, "ledger_mutations") if r["_table"] == "ledger"}
        end, _ = apply_sequential(start, [log[k] for k in sorted(log)], LEDGER.columns, LEDGER.limits)
        changes = [r.asDict() for r in ledger.ledger_net_changes(spark, folder, chunk=50).collect()]
        assert len({c["id"] for c in changes}) == len(changes)

        before, after = ({r["id"]: r for r in rows if r["id"] is not None} for rows in (start, end))
        assert {c["id"] for c in changes} == {k for k in {*before, *after} if comparable([before[k]] if k in before else []) != comparable([after[k]] if k in after else [])}
        for c in changes:
            new, old = after.get(c["id"]), before.get(c["id"])
            assert c["_op"] == ("insert_or_update" if new else "delete")
            assert c["_set"] == [x for x in LEDGER.writable if new and (old is None or old[x] != new[x])]
            assert all(c[x] is None for x in LEDGER.writable if x not in c["_set"])

        sent = changes + rng.choices(changes, k=len(changes))
        rng.shuffle(sent)
        assert comparable(apply_sequential(start, sent, LEDGER.columns, LEDGER.limits)[0]) == comparable(end)


class CountingStore:
    """Fails the job when a batch is too large; counts the changes that it gets."""

    def __init__(self, changes):
        self.changes = changes

    def apply(self, batch):
        assert len(batch) == 1 or sum(map(len, batch)) <= 10_240
        self.changes.add(len(batch))


def test_sent_without_a_shuffle(spark, data_dir):
    changes = ledger.ledger_net_changes(spark, os.path.join(data_dir, "sf0.01")).checkpoint()
    seen = spark.sparkContext.accumulator(0)
    send_changes(changes, lambda: CountingStore(seen), order=None)
    assert seen.value == changes.count()
