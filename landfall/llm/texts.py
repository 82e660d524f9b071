"""Whole columns of text as flat numpy arrays: bytes, words, and hashes of any span.

Functions that run inside tasks work on slices of an Arrow batch that hold a
fraction of a megabyte of text, so memory stays bounded however long the batches are.
A single text is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
SLICE_BYTES = 1 << 18
CONTINUATION = 0xC0, 0x80  # mask and value of the UTF-8 bytes that continue a character
# Space, tab, line feed, vertical tab, form feed, carriage return: what parts words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)  # A-Z in lower case
LOWER[ord("A"):ord("Z") + 1] += 32


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``most`` bytes, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to
    release_memory()


def release_memory() -> None:
    """Return freed memory to the system: the process goes on to idle or to run other tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def releasing(task: Task) -> Task:
    """For tasks that hold much until they end: return that memory, too, when all of it is free."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return run


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins (one more than texts); NULL is empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset:]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_bytes(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones, and so on: high bytes that are mostly zero compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes()


def join_bytes(data: bytes, dtype: np.dtype | type | list) -> np.ndarray:
    """The values that ``split_bytes`` took apart."""
    dtype = np.dtype(dtype)
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1).T.tobytes(), dtype)


def starts_character(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a code point."""
    return (data & CONTINUATION[0]) != CONTINUATION[1]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every maximal run without white space, and the number of words before each text.

    Words never span two texts. The third array has one entry more than there
    are texts, so text i holds words ``first[i]:first[i + 1]``.
    """
    return runs(~WHITE_SPACE[data], bounds)


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every maximal run of true values within one text, and the runs before each text."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    full = bounds[:-1][bounds[:-1] < bounds[1:]]  # where a text with bytes begins
    begins[full] = inside[full]
    ends[full[1:] - 1] = inside[full[1:] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return starts, stops, np.searchsorted(starts, bounds)


def owners(first: np.ndarray) -> np.ndarray:
    """For items counted by ``first`` (see ``words``), the index of the text that holds each."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % 2**64, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class SpanHashes:
    """64-bit hashes of arbitrary byte spans of one buffer, each in constant time.

    Equal spans hash alike wherever they stand, in any buffer and process.
    """

    def __init__(self, data: np.ndarray):
        powers = _powers(_BASE, len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[:-1], out=self._sums[1:])
        self._inverse = _powers(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(spans + (ends - starts).astype(np.uint64))


def repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its owner has the same key earlier, and whether it has it anywhere else."""
    joint = mix(keys + owner.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    order = np.argsort(joint, kind="stable")
    same = joint[order][1:] == joint[order][:-1]
    earlier, elsewhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    elsewhere[order[1:]] = same
    elsewhere[order[:-1]] |= same
    return earlier, elsewhere
