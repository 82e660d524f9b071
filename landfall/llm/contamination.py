"""Benchmark passages in documents, found by one Aho-Corasick automaton over words.

Items and documents are normalised alike: lower case, and only runs of letters
and digits count as words. Every word of the benchmark gets a number, and the
automaton holds each run of WINDOW words of every item. A document is read
once, as the numbers of its words; words that the benchmark lacks have none
and end every match. Whatever is found is mapped back to places in the
original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.texts import LOWER, SpanHashes, Task, owners, runs, slices, starts_character, utf8
from landfall.sources.tables import read_table

WINDOW = 10  # words in a row that must agree
PART_BYTES = 4 << 20  # benchmark text in one automaton, which takes about 100 times as much memory
# Bytes of words: digits, small letters, and all of characters outside ASCII.
INSIDE = np.zeros(256, bool)
INSIDE[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
RESULTS = ("n_words", "spans", "items")
SPANS = "array<struct<first: int, last: int, start: int, end: int>>"


def normalised(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, begin, end and hash of every word, and the words before each text."""
    data, bounds = utf8(column)
    small = LOWER[data]
    starts, ends, first = runs(INSIDE[small], bounds)
    return data, starts, ends, SpanHashes(small).of(starts, ends), first


def passages(ids: list[str], texts: pa.Array, window: int = WINDOW) -> dict:
    """The items' ids, their words as numbers, and the vocabulary that gives the numbers: all that tasks need."""
    *_, hashes, first = normalised(texts)
    vocabulary, words = np.unique(hashes, return_inverse=True)
    return {"ids": ids, "words": words.astype(np.uint32) + 1, "first": first, "vocabulary": vocabulary, "window": window}


def automaton(known: dict) -> tuple[ahocorasick.Automaton, list[int], list[set[str]]]:
    """The automaton over all windows, and by window its length and the items that hold it.

    It is kept in ``known``, which a Python worker keeps for its next tasks.
    """
    if "automaton" not in known:
        machine = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        lengths: list[int] = []
        holders: list[set[str]] = []
        for item, a, b in zip(known["ids"], known["first"][:-1], known["first"][1:], strict=True):
            words = tuple(known["words"][a:b].tolist())
            for k in range(max(1, len(words) - known["window"] + 1) if words else 0):
                key = words[k:k + known["window"]]
                at = machine.get(key, -1)
                if at < 0:
                    at = len(lengths)
                    machine.add_word(key, at)
                    lengths.append(len(key))
                    holders.append(set())
                holders[at].add(item)
        if lengths:
            machine.make_automaton()
        known["automaton"] = machine, lengths, holders
    return known["automaton"]


def find(known: dict, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which of the hashed words lie in a window, and by text the items found there."""
    machine, lengths, holders = automaton(known)
    steps, found = np.zeros(len(hashes) + 1, np.int64), {}
    if lengths and len(hashes):
        vocabulary = known["vocabulary"]
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        numbers = np.where(vocabulary[at] == hashes, at + 1, 0)
        owner, least = owners(first), min(lengths)
        # A stretch of one text without unknown words is all that a match can lie in.
        for a, b in zip(*runs(numbers > 0, first)[:2], strict=True):
            if b - a < least:
                continue
            for last, window in machine.iter(tuple(numbers[a:b].tolist())):
                end = a + last + 1
                steps[end - lengths[window]] += 1
                steps[end] -= 1
                found.setdefault(int(owner[a]), set()).update(holders[window])
    return np.cumsum(steps[:-1]) > 0, found


def find_passages(documents: DataFrame, benchmark: DataFrame, *, keep: list[str], part_bytes: int = PART_BYTES) -> DataFrame:
    """The columns ``keep`` of every document, with n_words, spans and items.

    ``benchmark`` has item_id and text. An item shorter than a window counts as
    one window; an item without words, or with a NULL id, is never found. Rows
    with the same id are one item. ``spans`` are the maximal runs of words that
    lie in found windows: numbers of the first and last word, and the code
    points of the original text from which and up to which they go. ``items``
    are the ids found, sorted as strings. A NULL text has no words. A column of
    ``keep`` gives way to a result of the same name.

    A benchmark of more than ``part_bytes`` is searched for in several parts, one
    after another, so that no automaton outgrows a worker's memory.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string").alias("id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    keep = [c for c in keep if c not in RESULTS]
    kept = F.struct(*keep, F.lit(0).alias("_")).alias("kept")  # a struct needs a field
    found = documents.select(kept, "text", F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() AS {SPANS})").alias("spans"),
                             F.expr("cast(array() AS array<string>)").alias("items"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        known = spark.sparkContext.broadcast(passages(rows["id"].to_pylist(), rows["text"].combine_chunks()))
        found = found.mapInArrow(scan(known, again=part > 0, last=part == parts - 1), found.schema)
        if part < parts - 1:
            found = found.checkpoint()  # else all automata would be in memory at once
    return found.select(*(F.col("kept").getField(c).alias(c) for c in keep), *RESULTS)


def scan(known: Broadcast[dict], *, again: bool, last: bool) -> Task:
    """Find the ``known`` passages; if ``again``, add to what was found before. The last search drops the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, starts, ends, hashes, first = normalised(part.column("text"))
            hit, found = find(known.value, hashes, first)
            items = part.column("items").to_pylist()
            for text, more in found.items():
                items[text] = sorted({*items[text], *more})
            for text, spans in enumerate(part.column("spans").to_pylist() if again else []):
                for x in spans:
                    hit[first[text] + x["first"]:first[text] + x["last"] + 1] = True
            a, b, counts = runs(hit, first)
            bounds = utf8(part.column("text"))[1]
            points = np.concatenate([[0], np.cumsum(starts_character(data))])
            owner = owners(counts)
            spans = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (a - first[owner], b - 1 - first[owner], points[starts[a]] - points[bounds[owner]], points[ends[b - 1]] - points[bounds[owner]])],
                names=["first", "last", "start", "end"])
            text = pa.nulls(part.num_rows, pa.string()) if last else part.column("text")
            yield pa.RecordBatch.from_arrays(
                [part.column("kept"), text, pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), spans), pa.array(items, pa.list_(pa.string()))],
                names=["kept", "text", *RESULTS])

    return run


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a digest of the items found."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")
