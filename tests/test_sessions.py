"""Sessions of a stream with late records, copies and a restart, against one pass over the sorted records."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from landfall.schemas import BROKER_RECORD
from landfall.streaming.keyed_tables import PROVIDER, ROCKSDB
from landfall.streaming.sessions import GAP, account_sessions, current_sessions

MIDNIGHT = datetime(2024, 3, 1, tzinfo=timezone.utc)


@pytest.fixture()
def keyed_state(spark):
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    yield
    spark.conf.set(PROVIDER, before)


def expected(records):
    out, gap = [], timedelta(microseconds=GAP)
    for key, at, _ in sorted({(r[0], r[5], r[4]) for r in records if r[0] is not None}):
        if out and out[-1][0] == key and at - out[-1][2] < gap:
            out[-1][2:] = [at, out[-1][3] + 1]
        else:
            out.append([key, at, at, 1])
    return out


def test_late_records_extend_and_join_sessions(spark, scratch, keyed_state):
    rng = random.Random(3)
    minutes = [-30, 0, 30, 59, 60, *(rng.randrange(-2000, 2000) for _ in range(150))]
    keys = [b"a", b"a", b"\xff", b"", None]
    records = [(rng.choice(keys), None, "t", 0, n, MIDNIGHT + timedelta(minutes=m), 0, None) for n, m in enumerate(minutes)]
    rng.shuffle(records)
    for part in (records[:80], records[60:]):  # some are delivered again after the restart
        spark.createDataFrame(part, BROKER_RECORD).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(BROKER_RECORD).parquet(f"{scratch}/in")
        account_sessions(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination()
    got = current_sessions(spark, f"{scratch}/out").collect()
    utc = lambda t: t.astimezone(timezone.utc)
    assert sorted([bytes(r.key), utc(r.started_at), utc(r.ended_at), r.records] for r in got) == expected(records)


def test_keys_are_grouped_without_python(spark, scratch, keyed_state, capsys):
    """A call per key would take most of the time where keys are many."""
    records = [(b"%d" % n, None, "t", 0, n, MIDNIGHT, 0, None) for n in range(50)]
    spark.createDataFrame(records, BROKER_RECORD).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(BROKER_RECORD).parquet(f"{scratch}/in")
    query = account_sessions(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Python" not in plan
    assert current_sessions(spark, f"{scratch}/out").count() == 50
