import datetime as dt
import os

import duckdb

from landfall.plans.backfill import records_in_range


def test_range_is_chosen_by_offsets_of_record_time(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    start = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\" FROM '{folder}/broker_records.parquet'"
    ).fetchall()
    parts = {}
    for topic, part, off, ts in rows:
        parts.setdefault((topic, part), []).append((off, ts))
    want = set()
    for (topic, part), recs in parts.items():
        recs.sort()
        first = next((o for o, t in recs if t >= start), None)
        stop = next((o for o, t in recs if t >= end), None)
        if first is None:
            continue
        want |= {(topic, part, o) for o, _ in recs if o >= first and (stop is None or o < stop)}
    log = spark.read.parquet(f"{folder}/broker_records.parquet")
    got = records_in_range(log, start, end).select("topic", "partition", "offset").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_connector_options():
    from landfall.plans.backfill import broker_range_options
    from landfall.sources.broker import kafka_options

    opts = kafka_options("b:9092", ["a", "b"])
    assert opts == {"kafka.bootstrap.servers": "b:9092", "subscribe": "a,b",
                    "kafka.isolation.level": "read_committed", "includeHeaders": "true"}
    start = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    rng = broker_range_options("b:9092", ["a"], start, start + dt.timedelta(days=1))
    assert (rng["startingTimestamp"], rng["endingTimestamp"]) == ("1706745600000", "1706832000000")
    assert rng["startingOffsetsByTimestampStrategy"] == "latest"
    assert rng["kafka.isolation.level"] == "read_committed"
