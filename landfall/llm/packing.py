"""Packing tokenised documents into sequences of a fixed length, in one pass with bounded memory.

Every partition keeps a fixed number of open windows. A piece goes to the
window that it fills best. When none has room, the fullest window is topped up
with the head of the piece and emitted, and the rest goes on. At the end of the
partition the windows still open are merged into full ones; what remains is
emitted in sequences whose lengths are powers of two, which need no padding.
No document is shuffled, and a lost task is redone from its own input alone.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.llm.texts import LOWER, SpanHashes, runs, slices, utf8
from landfall.sources.tables import read_table

LENGTH = 2048
OPEN = 16  # windows open at once in each partition
END = 1  # the token that ends a document
VOCABULARY = "word_bpe_49k.json"
# White space at which texts can be cut for this vocabulary: its splitter drops it, so no token spans it.
CUTS = np.zeros(256, bool)
CUTS[[0x20, 0x0A, 0x09, 0x0D]] = True
# Between a letter and one of these marks, in either order, its splitter always begins a new word. But an
# apostrophe belongs with the letters after it, and bars stay whole because they stand in special tokens.
LETTERS, MARKS = np.zeros(256, bool), np.zeros(256, bool)
LETTERS[list(string.ascii_letters.encode())] = True
MARKS[list((string.punctuation + string.digits).replace("|", "").encode())] = True
LEADING = MARKS.copy()
LEADING[ord("'")] = False
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
CACHED_WORDS = 600_000


class WordTokens:
    """Token ids of whole texts. Each distinct word is tokenised once and remembered by its hash."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(vocabulary)
        # Its merges work on bytes, each written as a character.
        written = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: written(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.forget()

    def forget(self) -> None:
        # Entry 0 is the end of a document; its hash is 0, which sorts first.
        self.hashes, self.entry = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        self.ids, self.first = np.array([END], np.uint32), np.array([0, 1])

    def tokenise(self, words: list[str]) -> list[list[int]]:
        # A word of Latin letters is one word to the splitter too. It needs only the merges: a fifth of the time.
        plain = [LATIN.fullmatch(x) for x in words]
        others = [x for x, easy in zip(words, plain, strict=True) if not easy]
        # In small lots: the tokenizer's results take a hundred times the memory of the ids.
        lots = (others[k:k + 1000] for k in range(0, len(others), 1000))
        found = (x.ids for lot in lots for x in self.tokenizer.encode_batch(lot, add_special_tokens=False))
        merges, letters = self.tokenizer.model.tokenize, self.letters
        return [[t.id for t in merges(x.lower().translate(letters))] if easy else next(found) for x, easy in zip(words, plain, strict=True)]

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self.tokenise(words)
        entries = len(self.first) - 1 + np.arange(len(words))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32)])
        hashes, entries = np.concatenate([self.hashes, hashes]), np.concatenate([self.entry, entries])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.entry = hashes[order], entries[order]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's closed by END, and where each text begins (one more than texts)."""
        data, bounds = utf8(column)
        if b"<|" not in data.tobytes():  # its special tokens are in lower case; all else it lowers itself
            data = LOWER[data]
        starts, ends, _ = runs(~CUTS[data], bounds)
        a, b = data[:-1], data[1:]
        points = np.flatnonzero(LETTERS[a] & MARKS[b] | LEADING[a] & LETTERS[b]) + 1
        starts, ends = merged(starts, points), merged(ends, points)
        before = np.searchsorted(starts, bounds)
        hashes, example, which = np.unique(SpanHashes(data).of(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self.forget()
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        new = np.flatnonzero(self.hashes[at] != hashes)
        if len(new):
            text = data.tobytes()
            self.learn(hashes[new], [text[starts[i]:ends[i]].decode() for i in example[new]])
        entries = self.entry[np.searchsorted(self.hashes, hashes)][which]
        entries = np.insert(entries, before[1:], 0)
        lengths = self.first[entries + 1] - self.first[entries]
        begins = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(begins[-1]) + np.repeat(self.first[entries] - begins[:-1], lengths)]
        return ids, begins[before + np.arange(len(before))]


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """Shared by all tasks that a Python worker runs, so that each word is tokenised once per worker."""
    return WordTokens(vocabulary)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distinct values of two sorted arrays, sorted."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return both[np.append(True, both[1:] != both[:-1])] if len(both) else both


@dataclass
class Piece:
    """Part of a document: its row's values, its first token's place there, its ids and the document's length."""

    row: tuple
    start: int
    ids: np.ndarray
    total: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[:length]), replace(self, start=self.start + length, ids=self.ids[length:])


class Windows:
    """A fixed number of open windows; ``emit`` receives the pieces of every finished sequence."""

    def __init__(self, emit: Callable[[list[Piece]], None], length: int = LENGTH, most: int = OPEN):
        self.emit, self.length, self.most = emit, length, most
        self.open: list[list[Piece]] = []
        self.room: list[int] = []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.length:
            full, piece = piece.cut(self.length)
            self.emit([full])
        while len(piece.ids):
            fits = [(room, k) for k, room in enumerate(self.room) if room >= len(piece.ids)]
            if fits:
                self.place(min(fits)[1], piece)
                return
            if len(self.open) < self.most:
                self.open.append([])
                self.room.append(self.length)
                self.place(len(self.open) - 1, piece)
                return
            fullest = self.room.index(min(self.room))
            head, piece = piece.cut(self.room[fullest])
            self.place(fullest, head)

    def place(self, k: int, piece: Piece) -> None:
        self.open[k].append(replace(piece, ids=piece.ids.copy()))  # else it would keep a whole slice in memory
        self.room[k] -= len(piece.ids)
        if not self.room[k]:
            self.emit(self.open.pop(k))
            self.room.pop(k)

    def finish(self) -> None:
        """Merge what is open into full sequences and a rest whose lengths are powers of two."""
        left = [piece for window in self.open for piece in window]
        tokens = sum(len(piece.ids) for piece in left)
        self.open, self.room = [], []
        while tokens:
            size = min(self.length, 1 << tokens.bit_length() - 1)
            tokens -= size
            sequence = []
            while size:
                head, rest = left.pop(0).cut(size)
                sequence.append(head)
                size -= len(head.ids)
                if len(rest.ids):
                    left.insert(0, rest)
            self.emit(sequence)


def pack(documents: DataFrame, vocabulary: str, *, keep: list[str], with_ids: bool = True) -> DataFrame:
    """Pack the whole texts of ``documents`` into sequences of at most LENGTH tokens.

    ``vocabulary`` is the text of a tokenizer file. Returns a row per piece:
    the columns ``keep`` of its document, start, length, ids_crc32 (of the ids
    as little-endian 32-bit numbers), doc_tokens, sequence_id, offset and, if
    asked for, ids. A NULL text counts as empty and yields its end token.
    Repeated rows are packed each for itself.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    fields = [*(documents.schema[c] for c in keep), *(T.StructField(c, T.LongType()) for c in numbers)]
    fields += [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids
    schema = T.StructType(fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, rows = word_tokens(shared.value), []
        sequence = TaskContext.get().partitionId() << 40

        def emit(pieces: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for x in pieces:
                row = (*x.row, x.start, len(x.ids), zlib.crc32(x.ids.astype("<u4").tobytes()), x.total, sequence, offset)
                rows.append((*row, x.ids) if with_ids else row)
                offset += len(x.ids)
            sequence += 1

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * len(arrow)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

        windows = Windows(emit)
        for part in slices(batches, "_text"):
            ids, begins = tokens(part.column("_text"))
            kept = zip(*(part.column(c).to_pylist() for c in keep), strict=True)
            for row, a, b in zip(kept, begins[:-1], begins[1:], strict=True):
                windows.add(Piece(row, 0, ids[a:b], int(b - a)))
            yield batch()
        windows.finish()
        yield batch()

    return documents.select(*keep, F.col("text").alias("_text")).mapInArrow(run, schema)


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents; one row per piece, with the checksum of its ids in place of the ids."""
    return pack(read_table(spark, tables_dir, "documents"), read_vocabulary(), keep=["doc_id"], with_ids=False)
