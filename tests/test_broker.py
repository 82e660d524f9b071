import gzip
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from landfall.plans import broker
from tests.json_dialect import decode_message


def _records(folder):
    con = duckdb.connect()
    cur = con.execute(f"SELECT topic, \"partition\", \"offset\", key, value, headers, \"timestamp\" "
                      f"FROM '{folder}/broker_records.parquet'")
    return cur.fetchall()


def _status(value, headers):
    if value is None:
        return "tombstone", None
    gz = any(h["key"] == "content-encoding" and h["value"] == b"gzip" for h in (headers or []))
    if gz:
        try:
            if not value:
                raise ValueError
            text = gzip.decompress(value).decode("utf-8", errors="replace")
        except (OSError, EOFError, ValueError):
            return "bad_payload", None
    else:
        text = value.decode("utf-8", errors="replace")
    msg = decode_message(text, extra=("sent_at",))
    return ("ok", msg) if msg else ("bad_message", None)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    want = {}
    for topic, part, off, key, value, headers, _ in _records(folder):
        st, msg = _status(value, headers)
        want.setdefault((topic, part, off), set()).add((st, msg))
    got = {}
    for r in broker.decode_broker_records(spark, folder).collect():
        msg = (r.id, r.name, r.location, r.sent_at) if r.status == "ok" else None
        got.setdefault((r.topic, r.partition, r.offset), set()).add((r.status, msg))
    assert got == want


def test_tagged_outputs_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    dec = broker.decode_broker_records(spark, folder)
    tags = {r.tag: r["count"] for r in broker.tagged_outputs(spark, folder).groupBy("tag").count().collect()}
    assert tags["main"] == dec.where(F.col("status") == "ok").count()
    assert tags["no_location"] == dec.where((F.col("status") == "ok") & F.col("location").isNull()).count()
    assert tags["rejected"] == dec.where(F.col("status").isin("bad_payload", "bad_message")).count()


def test_lag_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lags = broker.lags(broker.broker_log(spark, folder)).select("topic", "lag_s").collect()
    by_topic = {}
    for r in lags:
        if r.lag_s is not None:
            by_topic.setdefault(r.topic, []).append(r.lag_s)
    for r in broker.approx_lag_quantiles(spark, folder).collect():
        xs = sorted(by_topic[r.topic])
        n = len(xs)
        for q, v in ((0.5, r.p50_lag_s), (0.9, r.p90_lag_s), (0.99, r.p99_lag_s)):
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    dec = broker.decode_broker_records(spark, folder).where((F.col("status") == "ok") & F.col("id").isNotNull())
    exact = {r.topic: r.n for r in dec.groupBy("topic").agg(F.count_distinct("id").alias("n")).collect()}
    for r in broker.approx_distinct_ids_by_topic(spark, folder).collect():
        assert abs(r.approx_ids - exact[r.topic]) <= 0.05 * exact[r.topic]
    recs = broker.broker_log(spark, folder).where(F.col("key").isNotNull())
    from landfall.functions.temporal import utc_date
    exact = {r.day: r.n for r in recs.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count_distinct("key").alias("n")).collect()}
    for r in broker.approx_distinct_accounts_by_day(spark, folder).collect():
        assert abs(r.approx_accounts - exact[r.day]) <= 0.05 * exact[r.day]


def test_upsert_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    best = {}

    def offer(key, order, value):
        if key not in best or order > best[key][0]:
            best[key] = (order, value)

    def nl(x):
        return (0, "") if x is None else (1, x)

    raw = duckdb.connect().execute(
        f"SELECT id, name, location, epoch_us(insertion_timestamp), run_id FROM '{folder}/raw_messages.parquet'"
    ).fetchall()
    for i, name, loc, t, run in raw:
        if i is not None:
            offer(i, (nl(t), 0, nl(None), nl(None), nl(None), nl(run), nl(name), nl(loc)), (name, loc, "raw"))
    for topic, part, off, key, value, headers, ts in _records(folder):
        st, msg = _status(value, headers)
        if st == "ok" and msg[0] is not None:
            t = int(ts.timestamp() * 1_000_000)
            offer(msg[0], (nl(t), 1, nl(topic), nl(part), nl(off), nl(None), nl(msg[1]), nl(msg[2])),
                  (msg[1], msg[2], "broker"))
    got = {r.id: (r.name, r.location, r.source) for r in broker.upsert_messages_by_id(spark, folder).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_status_counts_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    counts = broker.broker_status_counts(spark, folder).groupBy("topic").agg(F.sum("records").alias("n"))
    want = broker.broker_log(spark, folder).groupBy("topic").count()
    assert {r.topic: r.n for r in counts.collect()} == {r.topic: r["count"] for r in want.collect()}


def _parse_sent_at(text):
    import datetime as dt
    import re

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:[0-5]\d)?"
                     r"(?:\[([^\[\]]+)\])?", text)
    if not m:
        return None, None
    y, mo, d, h, mi, s, frac, off, zone = m.groups()
    try:
        wall = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")[:6]),
                           tzinfo=dt.timezone.utc)
    except ValueError:
        return zone, None
    if off and off != "Z":
        sign = -1 if off[0] == "-" else 1
        wall -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return zone, wall


def test_parse_sent_at_matches_brute_force(spark, data_dir):
    import datetime as dt

    folder = os.path.join(data_dir, "sf0.01")
    got = broker.parse_sent_at(spark, folder).select(
        "sent_at", "zone", F.unix_micros("sent_at_utc").alias("us")).collect()
    assert got
    for r in got:
        zone, instant = _parse_sent_at(r.sent_at)
        want_us = None if instant is None else (instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
        assert (r.us, r.zone) == (want_us, zone), r.sent_at
