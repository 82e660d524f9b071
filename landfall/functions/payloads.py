"""Gzip and UTF-8 handling for payload columns.

Spark SQL has no gzip function, so packing and unpacking run in Arrow-batched
pandas UDFs over the standard library's ``gzip``; everything around them
(choosing which rows to unpack, UTF-8 repair of plain bytes) stays in the JVM.
Rows that need no unpacking reach the UDF as NULL and cost almost nothing.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GZIP_MAGIC = b"\x1f\x8b"
REASON_BAD_PAYLOAD = "payload cannot be unpacked"

UNPACKED = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("text", T.StringType()),
])


def gunzip_bytes(data: bytes) -> bytes:
    """Decompress one gzip stream of one or more members; raise on bad input.

    Zero bytes, bytes without the gzip magic and truncated streams all raise.
    """
    if not data or data[:2] != GZIP_MAGIC:
        raise ValueError("not gzip data")
    out = []
    rest = data
    while rest:
        d = zlib.decompressobj(16 + zlib.MAX_WBITS)
        out.append(d.decompress(rest))
        if not d.eof:
            raise ValueError("truncated gzip stream")
        rest = d.unused_data
        if rest and rest[:2] != GZIP_MAGIC:
            raise ValueError("trailing bytes after gzip member")
    return b"".join(out)


def _unpack_one(b):
    if b is None:
        return (None, None)
    try:
        return (True, gunzip_bytes(bytes(b)).decode("utf-8", errors="replace"))
    except (ValueError, zlib.error, EOFError):
        return (False, None)


@F.pandas_udf(UNPACKED)
def unpack_gzip(s: pd.Series) -> pd.DataFrame:
    """Gzip bytes to ``struct<ok, text>``.

    NULL gives (NULL, NULL); undecodable bytes give (false, NULL); otherwise
    (true, text), with invalid UTF-8 replaced by U+FFFD and several members
    joined.
    """
    rows = [_unpack_one(b) for b in s]
    return pd.DataFrame(rows, columns=["ok", "text"], index=s.index)


@F.pandas_udf(T.BinaryType())
def pack_gzip(s: pd.Series) -> pd.Series:
    """UTF-8 text to one gzip stream with a fixed header time; NULL stays NULL."""
    return s.map(
        lambda t: None if t is None else gzip.compress(t.encode("utf-8"), compresslevel=6, mtime=0)
    )


def utf8_text(b: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(b.cast("string"))


def header_says_gzip(headers: Column) -> Column:
    """True when any broker header has key ``content-encoding`` and value ``gzip``."""
    return F.coalesce(
        F.exists(
            headers,
            lambda h: (h["key"] == F.lit("content-encoding")) & (h["value"] == F.lit(b"gzip")),
        ),
        F.lit(False),
    )


def attribute_says_gzip(attributes: Column) -> Column:
    """True when any message attribute has key ``content-encoding`` and value ``gzip``."""
    return F.coalesce(
        F.exists(
            attributes,
            lambda a: (a["key"] == F.lit("content-encoding")) & (a["value"] == F.lit("gzip")),
        ),
        F.lit(False),
    )


def with_payload_text(
    df: DataFrame,
    payload: str,
    is_gzip: Column,
    ok_col: str = "payload_ok",
    text_col: str = "text",
) -> DataFrame:
    """Add ``ok_col`` and ``text_col`` for a payload, gunzipped when ``is_gzip`` holds.

    Plain payloads are read as UTF-8 in the JVM; gzip payloads are unpacked in
    a pandas UDF that sees only the gzip rows. ``ok`` is false when unpacking
    fails and NULL when the payload is NULL; ``text`` is NULL unless ok.
    """
    tmp = f"__{text_col}_unpacked"
    gz = f"__{text_col}_gz"
    p = F.col(payload)
    staged = df.withColumn(gz, is_gzip).withColumn(tmp, unpack_gzip(F.when(F.col(gz), p)))
    ok = (
        F.when(p.isNull(), F.lit(None).cast("boolean"))
        .when(F.col(gz), F.col(tmp)["ok"])
        .otherwise(F.lit(True))
    )
    text = F.when(F.col(gz), F.col(tmp)["text"]).otherwise(utf8_text(p))
    return staged.withColumn(ok_col, ok).withColumn(text_col, text).drop(tmp, gz)
