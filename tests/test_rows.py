import pytest
from pyspark.sql import functions as F
from landfall.operators.tagged import split_by_tag
from landfall.schemas import BROKER_RECORD
from landfall.sinks.text import read_lines, write_lines
from landfall.sources.broker import decode_big_endian_int, decode_bytes, decode_key_value, decode_string


@pytest.fixture()
def people(spark):
    return spark.createDataFrame([(1, "a b", "UK"), (2, None, None), (3, "", "US")], "n int, s string, loc string")


def test_tagged_outputs_and_undeclared_tag(people):
    outs = split_by_tag(people, {"uk": F.col("loc") == "UK", "any": F.lit(True)})
    try:
        assert outs["uk"].count() == 1 and outs["any"].count() == 3
        with pytest.raises(KeyError):
            outs["missing"]
    finally:
        outs.unpersist()


def test_key_value_decoders(spark):
    # Made-up records; one value is deliberately invalid UTF-8.
    rows = [(b"\x00\x01", b"caf\xc3\xa9", "t", 0, 1, None, 0, None),
            (b"\xff\xff\xff\xff\xff\xff\xff\xfe", b"\xff", "t", 0, 2, None, 0, None),
            (None, None, "t", 0, 3, None, 0, None)]
    df = spark.createDataFrame(rows, BROKER_RECORD)
    ints = decode_key_value(df, decode_big_endian_int, decode_string).orderBy("offset").collect()
    assert [(r.key, r.value) for r in ints] == [(1, "café"), (-2, "�"), (None, None)]
    raw = decode_key_value(df, decode_bytes, decode_bytes).orderBy("offset").first()
    assert (raw.key, raw.value, raw.topic) == (b"\x00\x01", b"caf\xc3\xa9", "t")


def test_write_lines_rejects_null(spark, scratch):
    df = spark.createDataFrame([("a",), ("",)], "v string")
    write_lines(df, "v", f"{scratch}/ok")
    assert sorted(r.line for r in read_lines(spark, f"{scratch}/ok").collect()) == ["", "a"]
    with pytest.raises(Exception):
        write_lines(spark.createDataFrame([("a",), (None,)], "v string"), "v", f"{scratch}/bad")
