import gzip

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions.payloads import pack_gzip, unpack_gzip, with_payload_text


def _unpack(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "b binary")
    return [(r.ok, r.text) for r in df.select(unpack_gzip(F.col("b")).alias("u")).select("u.*").collect()]


def test_unpack_cases(spark):
    # Made-up payloads; the truncated, empty and plain ones are deliberately broken gzip.
    two = gzip.compress(b"ab") + gzip.compress(b"cd")
    truncated = gzip.compress(b"hello world" * 10)[:-6]
    got = _unpack(spark, [gzip.compress(b""), gzip.compress("é\n東".encode()), two,
                          gzip.compress(b"\x61\xff"), b"", truncated, b"plain text", None])
    assert got == [(True, ""), (True, "é\n東"), (True, "abcd"), (True, "a�"),
                   (False, None), (False, None), (False, None), (None, None)]


def test_pack_then_unpack_large(spark):
    text = "line of text\n" * 80_000
    df = spark.createDataFrame([(text,), ("",), (None,)], "t string")
    packed = df.select(pack_gzip(F.col("t")).alias("p")).collect()
    assert packed[0].p[:2] == b"\x1f\x8b" and packed[2].p is None
    assert gzip.decompress(packed[0].p).decode() == text
    assert gzip.decompress(packed[1].p) == b""


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=50), min_size=1, max_size=5))
def test_round_trip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    packed = df.select("t", pack_gzip(F.col("t")).alias("p"))
    out = with_payload_text(packed, "p", F.lit(True), "ok", "back").collect()
    assert all(r.ok and r.back == r.t for r in out)


def test_plain_payload_is_utf8_repaired(spark):
    # Deliberately invalid UTF-8, made up for the test.
    df = spark.createDataFrame([(b"a\xffb",), (None,)], "p binary")
    rows = with_payload_text(df, "p", F.lit(False), "ok", "text").collect()
    assert (rows[0].ok, rows[0].text) == (True, "a�b")
    assert (rows[1].ok, rows[1].text) == (None, None)
