"""Locality-sensitive document fingerprints: quartile digests of hashed byte triplets.

Every three neighbouring bytes of a text are hashed to one of 256 buckets. The
digest writes, for each bucket, in which quartile of all bucket counts its
count lies (two bits), then the text's length on a logarithmic scale (one
byte). Small edits move few buckets, so the difference of two digests is
small. Equal texts have equal digests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.texts import owners, slices, utf8

BUCKETS = 256
LENGTH_STEPS = 8  # steps of the length code for each doubling
LENGTH_WEIGHT = 2.0  # difference for each step of the length code
MOST = 1.5 * BUCKETS  # differences from here on have likeness 0


def digests(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The digest of each text, one row of bytes each."""
    n = len(bounds) - 1
    counts = np.zeros((n, BUCKETS), np.int64)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        hashed = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        buckets = (hashed >> np.uint32(24)).astype(np.int64)
        lengths = np.maximum(np.diff(bounds) - 2, 0)  # triplets of each text
        first = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(first[-1]) + np.repeat(bounds[:-1] - first[:-1], lengths)
        counts = np.bincount(owners(first) * BUCKETS + buckets[at], minlength=n * BUCKETS).reshape(n, BUCKETS)
    ranked = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, :, None] > ranked[:, None, :]).sum(axis=2).astype(np.uint8).reshape(n, BUCKETS // 4, 4)
    packed = codes[:, :, 0] | codes[:, :, 1] << 2 | codes[:, :, 2] << 4 | codes[:, :, 3] << 6
    length = np.round(LENGTH_STEPS * np.log2(1 + np.diff(bounds))).clip(0, 255).astype(np.uint8)
    return np.hstack([packed, length[:, None]])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bounded difference score of digests row by row: 1 for equal digests, 0 for unrelated ones.

    Buckets differ by the distance of their quartiles, lengths by the steps between their codes.
    """
    unpack = lambda x: np.stack([x[:, :-1] >> k & 3 for k in (0, 2, 4, 6)], axis=2).astype(np.int16)
    apart = np.abs(unpack(a) - unpack(b)).sum(axis=(1, 2))
    longer = np.abs(a[:, -1].astype(np.int16) - b[:, -1].astype(np.int16))
    return 1 - np.minimum(1, (apart + LENGTH_WEIGHT * longer) / MOST)


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The digest of each text as hexadecimal digits; NULL counts as the empty text."""
    found = []
    for part in slices([pa.RecordBatch.from_arrays([text], names=["text"])], "text"):
        found += [row.tobytes().hex() for row in digests(*utf8(part.column("text")))]
    return pa.array(found, pa.string())


@F.arrow_udf(T.DoubleType())
def fingerprint_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1. Both must be results of ``fingerprint``."""
    rows = lambda x: np.frombuffer(bytes.fromhex("".join(x.to_pylist())), np.uint8).reshape(len(x), -1)
    return pa.array(likeness(rows(a), rows(b)) if len(a) else [], pa.float64())


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Every document with the ``fingerprint`` of its whole text."""
    return documents.withColumn("fingerprint", fingerprint("text"))
