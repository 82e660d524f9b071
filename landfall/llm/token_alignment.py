"""Aligning two tokenizers by what their tokens share: which pairs overlap, and how common each pair is.

Every text is cut by both tokenizers. Tokens whose bytes overlap are linked. Records of pair and document are
gathered in runs, sorted by pair with the first tokenizer's id in front, and compressed. A run is pre-aggregated: it
says of every pair how many of its documents hold it. These counts are dealt out by a radix of the first id, and
each share is merged with a heap, which sums up every pair and, since all pairs of one id come one after another,
yields the id's highest count. The sums go back to the runs, where they are added up by document.

Merging has two levels: runs are merged in batches, then the batches. So no task's work grows with the number of runs
that hold a very common pair.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.llm.texts import join_bytes, owners, releasing, slices, split_bytes, utf8
from landfall.session import checkpoint_root
from landfall.sources.tables import read_table

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID, PLACE = 20, 24  # binary digits of a token id and of a document's place in its run
RUN_LINKS = 4 << 20  # links from which on a run is closed
CELL_PAIRS = 2 << 20  # pairs of all runs in one share, about
BATCH = 64  # runs merged at a time
NUMBERS, SUMS = ("n_a", "n_b", "n_groups", "n_links"), ("n_best", "count_sum")
RESULTS = (*NUMBERS, *SUMS, "groups_sha256")


class Vocabulary:
    """The bytes of every token, and every id in decimal digits."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(x) for x in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        width = len(str(len(tokens)))
        written = np.arange(len(tokens))[:, None] // 10 ** np.arange(width)[::-1]
        self.digits = (written % 10 + ord("0")).astype(np.uint8)
        self.shown = (written > 0) | (np.arange(width) == width - 1)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        return self.data[np.arange(ends[-1] if len(ids) else 0) + np.repeat(self.start[ids] - ends + lengths, lengths)]


class Tokenizers:
    """Both tokenizers with their vocabularies, from the contents of their files."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        entries = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=entries, special_tokens={})
        self.bytes_a = Vocabulary(sorted(entries, key=entries.get))
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        piece = lambda k: bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode()
        self.bytes_b = Vocabulary([piece(k) for k in range(self.b.get_piece_size())])

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        return [self.a.encode_ordinary(" " + x) for x in texts], self.b.encode(texts, num_threads=1)


def tokenizers(files: dict) -> Tokenizers:
    """Built from the files once per Python worker, which keeps ``files`` for its next tasks."""
    if "built" not in files:
        files["built"] = Tokenizers(files["ranks"], files["pieces"])
    return files["built"]


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers, and where each list begins (one more than lists)."""
    first = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return np.fromiter((i for x in lists for i in x), np.int64, first[-1]), first


def written_groups(known: Tokenizers, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as bytes, ``a1,a2|b1;a3|b2,b3;``, and after which byte each token of ``b`` ends."""
    at_a = np.arange(len(a)) + np.searchsorted(group_b, group_a, side="left")
    at_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    width = max(known.bytes_a.digits.shape[1], known.bytes_b.digits.shape[1])
    signs = np.zeros((len(a) + len(b), width + 1), np.uint8)
    shown = np.zeros(signs.shape, bool)
    shown[:, -1] = True
    for at, ids, group, last, words in ((at_a, a, group_a, "|", known.bytes_a), (at_b, b, group_b, ";", known.bytes_b)):
        own = words.digits.shape[1]
        signs[at, width - own:width] = words.digits[ids]
        shown[at, width - own:width] = words.shown[ids]
        signs[at, -1] = np.where(np.append(group[1:] != group[:-1], True), ord(last), ord(","))
    return signs[shown], np.cumsum(shown.sum(axis=1))[at_b]


def align(known: Tokenizers, column: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Per text the four NUMBERS and the digest of its groups; then every link's pair and text."""
    texts = [x or "" for x in column.to_pylist()]
    (a, first_a), (b, first_b) = map(flat, known.encode(texts))
    data, bounds = utf8(pa.array([" " + x if x else "" for x in texts]))
    size = np.diff(bounds)
    total = lambda words, ids, first: np.diff(np.concatenate([[0], np.cumsum(words.length[ids])])[first])
    right = (size > 0) & (total(known.bytes_a, a, first_a) == size) & (total(known.bytes_b, b, first_b) == size)
    for words, ids, first in ((known.bytes_a, a, first_a), (known.bytes_b, b, first_b)):
        there = np.flatnonzero(right)
        wrong = words.joined(ids[right[owners(first)]]) != data[right[owners(bounds)]]
        right[there[np.unique(np.repeat(np.arange(len(there)), size[there])[wrong])]] = False
    a, b = a[right[owners(first_a)]], b[right[owners(first_b)]]

    # Texts stand one after another, and each one's end is an end for both tokenizers.
    end_a, end_b = np.cumsum(known.bytes_a.length[a]), np.cumsum(known.bytes_b.length[b])
    last = np.cumsum(np.where(right, size, 0))
    ends = np.union1d(end_a, end_b)
    common = np.intersect1d(end_a, end_b, assume_unique=True)
    text = np.searchsorted(last, ends, side="left")
    pairs = a[np.searchsorted(end_a, ends)] << ID | b[np.searchsorted(end_b, ends)]
    per_text = lambda found: np.bincount(np.searchsorted(last, found, side="left"), minlength=len(texts))
    numbers = np.column_stack([per_text(end_a), per_text(end_b), per_text(common), np.bincount(text, minlength=len(texts))])

    digests, at, done = [], 0, 0
    signs, upto = written_groups(known, a, b, np.searchsorted(common, end_a), np.searchsorted(common, end_b))
    for n in numbers[:, 1]:
        done += n
        digests.append(hashlib.sha256(signs[at:upto[done - 1] - 1]).hexdigest() if n else "")
        at = upto[done - 1] if n else at
    return numbers, digests, pairs, text


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Whole numbers of equally long arrays, compressed; their high bytes are mostly zero."""
    return zstandard.compress(split_bytes(np.concatenate(arrays).astype(np.int64)), 1)


def unpack_arrays(data: bytes, count: int = 2) -> np.ndarray:
    return join_bytes(zstandard.decompress(data), np.int64).reshape(count, -1)


def pack_pairs(pairs: np.ndarray, values: np.ndarray) -> bytes:
    """Sorted pairs and a number for each."""
    return pack_arrays(np.diff(pairs, prepend=0), values)


def firsts(values: np.ndarray) -> np.ndarray:
    """Where a new value begins in a sorted array."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def runs_of_pairs(links: np.ndarray) -> tuple[int, bytes, bytes]:
    """A run's distinct pairs: how many, and each with the number of its documents; and its records, which are, in the
    order of pairs, each document that holds the pair and how many links of it."""
    links = np.sort(links)
    new = firsts(links)
    records = links[new]
    pair = records >> PLACE
    start = firsts(pair)
    counted = lambda begins, values: np.diff(np.append(begins, len(values)))
    return len(start), pack_pairs(pair[start], counted(start, pair)), pack_arrays(records & (1 << PLACE) - 1, counted(new, links))


def unpack_pairs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = unpack_arrays(data)
    return np.cumsum(steps), counts


def merge_counts(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs of (pairs, counts): the distinct pairs, their sums, and whether a sum is its first id's highest."""
    bounds = [[*firsts(pairs >> ID).tolist(), len(pairs)] for pairs, _ in runs]
    heap = [(int(pairs[0]) >> ID, k, 0) for k, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(heap)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)]
    while heap:
        first, parts = heap[0][0], []
        while heap and heap[0][0] == first:
            _, k, at = heap[0]
            pairs, counts = runs[k]
            a, b = bounds[k][at:at + 2]
            parts.append((pairs[a:b], counts[a:b]))
            if b < len(pairs):
                heapq.heapreplace(heap, (int(pairs[b]) >> ID, k, at + 1))
            else:
                heapq.heappop(heap)
        pairs, counts = parts[0] if len(parts) == 1 else map(np.concatenate, zip(*parts, strict=True))
        if len(parts) > 1:
            order = np.argsort(pairs, kind="stable")
            pairs, counts = pairs[order], counts[order]
            new = firsts(pairs)
            pairs, counts = pairs[new], np.add.reduceat(counts, new)
        out.append((pairs, counts, counts == counts.max()))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def align_documents(documents: DataFrame, files: Broadcast[dict]) -> DataFrame:
    """kept, run, place in it, the NUMBERS and groups_sha256 of every document; and a row per run
    without a place but with its pairs and records."""
    numbers = [T.StructField(c, T.LongType()) for c in ("run", "place", *NUMBERS)]
    others = [T.StructField("groups_sha256", T.StringType()), T.StructField("n_pairs", T.LongType()),
              T.StructField("pairs", T.BinaryType()), T.StructField("records", T.BinaryType())]
    schema = T.StructType([T.StructField("kept", documents.schema["kept"].dataType), *numbers, *others])
    arrow = to_arrow_schema(schema)

    def rows(count: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(count, f.type) for f in arrow], schema=arrow)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, run = tokenizers(files.value), TaskContext.get().partitionId() << 32
        place, links = 0, [np.zeros(0, np.int64)]

        def closed() -> pa.RecordBatch:
            n, pairs, records = runs_of_pairs(np.concatenate(links))
            return rows(1, run=pa.array([run]), n_pairs=pa.array([n]), pairs=pa.array([pairs]), records=pa.array([records]))

        for part in slices(batches, "text"):
            counts, digests, pairs, text = align(known, part.column("text"))
            links.append(pairs << PLACE | place + text)
            yield rows(part.num_rows, kept=part.column("kept"), run=pa.array(np.full(part.num_rows, run)), place=pa.array(place + np.arange(part.num_rows)),
                       groups_sha256=pa.array(digests), **{c: pa.array(counts[:, k]) for k, c in enumerate(NUMBERS)})
            place += part.num_rows
            if sum(map(len, links)) >= RUN_LINKS or place >> PLACE - 1:
                yield closed()
                run, place, links = run + 1, 0, links[:1]
        if place:
            yield closed()

    return documents.mapInArrow(releasing(task), schema)


def count_pairs(runs: DataFrame) -> DataFrame:
    """How many documents of all runs hold each pair: run, cell, and for the run's pairs of that cell the counts.

    ``runs`` has run, n_pairs and pairs. Each count is doubled, and one is added if it is its first id's highest.
    """
    size = runs.agg(F.count("*").alias("runs"), F.sum("n_pairs").alias("pairs")).first()
    cells, batches = 1 + (size.pairs or 0) // CELL_PAIRS, 1 + size.runs // BATCH

    def deal(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in rows for row in batch.to_pylist()):
            pairs, counts = unpack_pairs(row["pairs"])
            cell = (pairs >> ID) % cells
            order = np.argsort(cell, kind="stable")
            ends = np.searchsorted(cell[order], np.arange(cells + 1))
            parts = [(c, order[a:b]) for c, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if a < b]
            yield pa.RecordBatch.from_pylist(
                [{"cell": c, "batch": row["batch"], "run": row["run"], "part": pack_pairs(pairs[at], counts[at])} for c, at in parts],
                pa.schema([("cell", pa.int64()), ("batch", pa.int64()), ("run", pa.int64()), ("part", pa.binary())]))

    def merge(group: pa.Table) -> pa.Table:
        pairs, counts, _ = merge_counts([unpack_pairs(x) for x in group["part"].to_pylist()])
        return pa.table({"cell": group["cell"][:1], "batch": group["batch"][:1], "part": [pack_pairs(pairs, counts)]})

    def settle(group: pa.Table) -> pa.Table:
        parts = [unpack_pairs(x)[0] for x in group["part"].to_pylist()]
        pairs, counts, highest = merge_counts([unpack_pairs(x) for x in group["part"].to_pylist()])
        told = 2 * counts + highest
        return pa.table({"cell": group["cell"], "batch": group["batch"], "told": [pack_pairs(x, told[np.searchsorted(pairs, x)]) for x in parts]})

    def answer(parts: pa.Table, settled: pa.Table) -> pa.Table:
        pairs, told = unpack_pairs(settled["told"][0].as_py())
        answers = [pack_arrays(told[np.searchsorted(pairs, unpack_pairs(x)[0])]) for x in parts["part"].to_pylist()]
        return pa.table({"run": parts["run"], "cell": parts["cell"], "cells": pa.array([cells] * len(answers)), "told": pa.array(answers, pa.binary())})

    dealt = runs.select("run", "pairs", F.pmod(F.xxhash64("run"), F.lit(batches)).alias("batch")).mapInArrow(deal, "cell long, batch long, run long, part binary")
    merged = dealt.groupBy("cell", "batch").applyInArrow(merge, "cell long, batch long, part binary")
    settled = merged.groupBy("cell").applyInArrow(settle, "cell long, batch long, told binary")
    return dealt.groupBy("cell", "batch").cogroup(settled.groupBy("cell", "batch")).applyInArrow(answer, "run long, cell long, cells long, told binary")


def sums_by_document(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """run, place, n_best and count_sum of every document with links."""

    def add_up(run: pa.Table, answers: pa.Table) -> pa.Table:
        pairs, holders = unpack_pairs(run["pairs"][0].as_py())
        told = np.zeros(len(pairs), np.int64)
        for row in answers.to_pylist():
            told[(pairs >> ID) % row["cells"] == row["cell"]] = unpack_arrays(row["told"], 1)[0]
        place, times = unpack_arrays(run["records"][0].as_py())
        told = np.repeat(told, holders)
        size = int(place.max(initial=-1)) + 1
        best, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
        np.add.at(best, place, times * (told & 1))
        np.add.at(total, place, times * (told >> 1))
        at = np.flatnonzero(total)
        return pa.table({"run": np.full(len(at), run["run"][0].as_py()), "place": at, "n_best": best[at], "count_sum": total[at]})

    return runs.select("run", "pairs", "records").groupBy("run").cogroup(counts.groupBy("run")).applyInArrow(add_up, "run long, place long, n_best long, count_sum long")


def alignment(documents: DataFrame, ranks: bytes, pieces: bytes, *, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document and how its tokens align.

    ``ranks`` and ``pieces`` are the contents of a byte-level rank file (A) and
    of a piece model (B). n_a and n_b count tokens; n_groups the stretches
    between places where tokens of both end; n_links the overlapping pairs of
    tokens; n_best those whose pair is held by as many documents as any pair
    of their A token; count_sum adds up these documents over all links.
    groups_sha256 is a digest of the groups. Texts that are NULL or empty, or
    that a tokenizer doesn't keep byte for byte, have no tokens. Repeated rows
    count each for itself. A column of ``keep`` gives way to a result of the same name.

    The tokens are found once: what comes of them is written to a new folder
    below the checkpoint folder, from which a lost task goes on.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast({"ranks": ranks, "pieces": pieces})
    folder = f"{checkpoint_root(spark)}/alignment-{uuid.uuid4()}"
    kept = F.struct(*(c for c in keep if c not in RESULTS), F.lit(0).alias("_"))  # a struct needs a field
    align_documents(documents.select(kept.alias("kept"), "text"), files).write.parquet(folder)
    stored = spark.read.parquet(folder)
    runs = stored.where("place IS NULL")
    sums = sums_by_document(runs, count_pairs(runs))
    own = stored.where("place IS NOT NULL").select("kept", "run", "place", *NUMBERS, "groups_sha256")
    none = F.lit(0).cast("long")
    return own.join(sums, ["run", "place"], "left").select(
        *(F.col("kept").getField(c).alias(c) for c in keep if c not in RESULTS), *NUMBERS, *(F.coalesce(c, none).alias(c) for c in SUMS), "groups_sha256")


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The two tokenizer files in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    path = Path(folder or os.environ["TOKENIZER_DIR"])
    return (path / RANKS).read_bytes(), (path / PIECES).read_bytes()


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of all documents."""
    return alignment(read_table(spark, tables_dir, "documents"), *read_tokenizers(), keep=["doc_id"])
