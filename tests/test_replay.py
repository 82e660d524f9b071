"""Replaying corrected lines. All lines are made up for the tests."""

import datetime as dt
import os
import uuid

import duckdb
import pytest

from landfall.plans import replay
from landfall.schemas import RAW_TABLE

CLOCK = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def table(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS landfall_replay LOCATION '{scratch}/db'")
    name = f"landfall_replay.raw_{uuid.uuid4().hex[:8]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_TABLE.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}, load_batch string) USING parquet PARTITIONED BY (load_batch) LOCATION '{scratch}/raw'")
    return name


def lines(spark, *rows):
    return spark.createDataFrame(rows, "source_file string, line_number long, value string, resend_id long")


def names(spark, table):
    spark.catalog.refreshTable(table)
    return sorted(r.name for r in spark.table(table).collect())


def test_each_line_once_over_failures_and_replays(spark, scratch, table, monkeypatch):
    quarantine = lines(spark, ("f", 1, "x", None), ("f", 1, "x", None), ("f", 2, "x", None), ("g", 1, "x", None), ("g", 2, "x", None)).drop("resend_id")
    first = lines(spark, ("f", 1, '{"name":"old"}', 1), ("f", 1, '{"name":"a"}', 5), ("f", 1, '{"name":"a"}', 5), ("f", 2, "still bad", 6),
                  ("g", 1, '{"name":"b"}', 2), ("g", 1, "worse", 9), ("h", 7, '{"name":"unknown"}', 3))
    log = f"{scratch}/log"

    def fail(*_):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patched:
        patched.setattr(replay, "write_batch", fail)  # after the log is written, before the table is
        with pytest.raises(RuntimeError):
            replay.replay_quarantine(quarantine, first, table, log, run_id="one", clock=CLOCK)
    assert names(spark, table) == []
    replay.replay_quarantine(quarantine, first, table, log, run_id="two", clock=CLOCK)
    assert names(spark, table) == ["a"]
    later = first.union(lines(spark, ("f", 2, '{"name":"c"}', 10)))
    for _ in range(2):
        replay.replay_quarantine(quarantine, later, table, log, clock=CLOCK)
        assert names(spark, table) == ["a", "c"]
    assert {tuple(r) for r in replay.waiting_lines(quarantine, log).select(*replay.LINE).collect()} == {("g", 1), ("g", 2)}
