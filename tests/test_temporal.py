import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.functions.temporal import iso_date, iso_instant, parse_iso_instant, utc_date, week_start

UTC = dt.timezone.utc

# Instant, its ISO text with three digits, and its week start.
TIME_CASES = [
    ("2019-10-07T00:00:00Z", "2019-10-07T00:00:00.000Z", "2019-10-07"),
    ("2019-10-06T23:59:59.999999Z", "2019-10-06T23:59:59.999Z", "2019-09-30"),
    ("2019-10-07T00:30:00+02:00", "2019-10-06T22:30:00.000Z", "2019-09-30"),
    ("2020-01-01T12:00:00Z", "2020-01-01T12:00:00.000Z", "2019-12-30"),
    ("2020-02-29T00:00:00Z", "2020-02-29T00:00:00.000Z", "2020-02-24"),
    ("2024-03-10T02:30:00Z", "2024-03-10T02:30:00.000Z", "2024-03-04"),
    ("1969-12-31T23:59:59.999500Z", "1969-12-31T23:59:59.999Z", "1969-12-29"),
]


def _instant(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_time_cases_in_two_zones(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(_instant(a),) for a, _, _ in TIME_CASES], "ts timestamp")
        rows = df.select(iso_instant(F.col("ts")).alias("iso"), iso_date(week_start(F.col("ts"))).alias("wk"),
                         utc_date(F.col("ts")).alias("d")).collect()
        for (text, iso, wk), r in zip(TIME_CASES, rows):
            assert r.iso == iso, text
            assert r.wk == wk, text
            assert r.d == _instant(text).date()
            assert dt.date.fromisoformat(r.wk).weekday() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_in_null_out(spark):
    r = spark.createDataFrame([(None,)], "ts timestamp").select(
        iso_instant(F.col("ts")).alias("a"), week_start(F.col("ts")).alias("b")).first()
    assert r.a is None and r.b is None


SENT_AT = [
    ("2024-01-01T08:03:04.825Z", None, "2024-01-01T08:03:04.825000"),
    ("2024-01-01T05:50:09.423898123-05:00", None, "2024-01-01T10:50:09.423898"),
    ("2024-01-01T20:44:50.026374123+09:05", None, "2024-01-01T11:39:50.026374"),
    ("2024-01-01T12:49:25Z", None, "2024-01-01T12:49:25"),
    ("2024-01-01T13:25:45", None, "2024-01-01T13:25:45"),
    ("2024-01-04T04:16:12.339+02:00[Europe/Paris]", "Europe/Paris", "2024-01-04T02:16:12.339000"),
    ("yesterday", None, None),
    ("2024-02-30T00:00:00Z", None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parse_sent_at(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in SENT_AT], "s string")
        rows = df.select(parse_iso_instant(F.col("s")).alias("p")).select(
            "p.zone", F.unix_micros("p.instant").alias("us")).collect()
        for (text, zone_name, want), r in zip(SENT_AT, rows):
            assert r.zone == zone_name, text
            if want is None:
                assert r.us is None, text
            else:
                w = dt.datetime.fromisoformat(want).replace(tzinfo=UTC)
                assert r.us == int(w.timestamp()) * 1_000_000 + w.microsecond, text
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_output_is_utc_in_any_session(spark):
    from landfall.functions.json_out import row_json

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(_instant("2024-03-10T02:30:00.123456Z"), None)], "ts timestamp, n string")
        assert df.select(row_json(["ts", "n"]).alias("j")).first().j == '{"ts":"2024-03-10T02:30:00.123Z"}'
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_jobs_do_not_depend_on_the_session_zone(spark, data_dir):
    import os

    from landfall.plans import broker, landing, ledger, raw
    from tests.support import spark_rows

    folder = os.path.join(data_dir, "sf0.01")
    jobs = [broker.week_start_buckets, broker.format_iso_instants, raw.weekly_location_counts,
            ledger.format_iso_dates, ledger.weekly_ledger_amounts, landing.late_landing_files]
    utc = [spark_rows(job(spark, folder)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        la = [spark_rows(job(spark, folder)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for job, a, b in zip(jobs, utc, la):
        assert a == b, job.__name__
