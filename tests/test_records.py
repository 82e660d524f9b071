"""Decoding into a caller's own record type. All lines are made up for the tests."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import types as T

from landfall.functions.records import decode_records_as, local_time

TYPE = T.StructType([
    T.StructField("key", T.StringType(), False),
    T.StructField("big", T.LongType()),
    T.StructField("small", T.ByteType()),
    T.StructField("price", T.DecimalType(20, 4)),
    T.StructField("done", T.BooleanType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("wall", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    local_time("opens"),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("place", T.StringType()),
])
AT = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)

GOOD = [
    ('{"key":"a","big":9223372036854775807}', {"big": 2**63 - 1}),
    ('{"key":"a","big":-9223372036854775808,"small":"-128"}', {"big": -(2**63), "small": -128}),
    ("  {'key':1.25, place:null} ", {"key": "1.25", "place": None}),
    ('{"key":"a","price":12345678901234.5678,"done":false,"Big":1,"other":{"x":[]}}', {"price": "12345678901234.5678", "done": False}),
    # A wall time that clocks in Los Angeles skip, at an offset and without one.
    ('{"key":"a","at":"2024-03-10T08:00:00.123456789+05:30","wall":"2024-03-10T02:30:00.123456","day":"2024-03-10"}',
     {"at": AT, "wall": AT, "day": dt.date(2024, 3, 10)}),
    ('{"key":"a","opens":"23:59:59.5","tags":["x","y"],"place":"US","key":"last"}', {"key": "last", "opens": "23:59:59.5", "tags": ["x", "y"], "place": "US"}),
]
BAD = [
    ('{"key":"a","big":9223372036854775808}', "big is no bigint"), ('{"key":"a","big":1.5}', "big is no bigint"), ('{"key":"a","big":"n/a"}', "big is no bigint"),
    ('{"key":"a","small":128}', "small is no tinyint"), ('{"key":{"x":1}}', "key is no string"), ('{"big":1}', "key is missing"),
    ('{"key":null}', "key is missing"), ('{"key":"a","at":"yesterday"}', "at is no timestamp"), ('{"key":"a","wall":"2024-01-01T00:00:00Z"}', "wall is no timestamp_ntz"),
    ('{"key":"a","day":"2024-02-30"}', "day is no date"), ('{"key":"a","opens":"24:00"}', "opens is no time"), ('{"key":"a","done":"maybe"}', "done is no boolean"),
    ("", "blank line"), ("[1]", "not exactly one JSON object"), ('{"key":"a"} {"key":"b"}', "not exactly one JSON object"), (None, "NULL text"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_every_type_in_two_time_zones(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        lines = spark.createDataFrame([(k, line) for k, (line, _) in enumerate(GOOD + BAD)], "k int, value string")
        decoded = decode_records_as(lines, "value", TYPE, {"place": "UK"})
        shown = decoded.selectExpr("k", "msg.reason", "msg.record.*", "unix_micros(msg.record.at) AS micros").drop("at")
        rows = {r.k: r.asDict() for r in shown.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for k, (line, want) in enumerate(GOOD):
        row = rows[k]
        assert row["reason"] is None, (line, row)
        want = {"key": "a", "place": "UK"} | want
        at = want.pop("at", None)
        assert row["micros"] == (at and int((at - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)))
        got = {c: str(v) if c == "price" and v is not None else v for c, v in row.items() if c not in ("k", "reason", "micros")}
        assert got == dict.fromkeys(got) | want
    assert [rows[len(GOOD) + k]["reason"] for k in range(len(BAD))] == [reason for _, reason in BAD]
