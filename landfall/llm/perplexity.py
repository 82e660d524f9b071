"""Quality rules: counts that betray poor text, and perplexity bands from an n-gram model of the corpus itself.

The model knows every pair of neighbouring words of all documents, so it grows
with the corpus. A pair is either taken from the other documents, as often as
they use it, or spelled byte by byte; both have the same chance. A document is
no evidence for itself. As each word stands in two pairs, a pair counts half.

Pairs are dealt out by their hashes. Each bucket sorts the hashes it gets,
counts them, and answers with what each document saves over spelling. So no
task holds the whole model, and texts are not shuffled.

Spelling follows a modified Kneser-Ney model of four neighbouring bytes, each
reduced to one of 64 classes. It only rates what no other document says, and is
small enough for every task to hold.

A document's perplexity is taken per word that has a letter or digit, so signs
between words add to it and don't thin it out. Each language has its own band of
usual perplexities; documents outside it are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.texts import WHITE_SPACE, SpanHashes, join_bytes, mix, owners, releasing, repeated, slices, split_bytes, starts_character, utf8, words
from landfall.sources.tables import read_table

ORDER = 4
CLASS_BITS = 6
SYMBOLS = b"#*$%&|<>"
LEAST = np.float32(1e-9)  # probability of what the estimates rule out
BLOCK = 1 << 21  # word pairs that a task gathers before it sends them
SENT = 40  # bits of a pair's hash that are sent; its bucket tells more
UNIT = 64  # savings are sent in fractions of a bit, as whole numbers, so that their sum doesn't depend on the order
BAND = 2.5  # interquartile ranges that a band extends beyond the quartiles


def _classes() -> np.ndarray:
    """Byte classes: letters each by itself, other ASCII by kind, bytes of longer characters by their low bits."""
    out = np.full(256, 52, np.uint8)  # control characters
    for k, letters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")):
        out[list(letters)] = 26 * k + np.arange(26)
    for k, kind in enumerate((b" \t\n\r\v\f", b"0123456789", b".,;:", b"!?", b"'\"()[]{}-_/\\@+=~^`", SYMBOLS)):
        out[list(kind)] = 53 + k
    out[128:192] = 59 + (np.arange(128, 192) & 3)
    out[192:] = 63
    return out


CLASSES = _classes()
SPOKEN = (CLASSES < 52) | (CLASSES == CLASSES[ord("0")]) | (np.arange(256) >= 128)  # bytes of letters and digits


def ngrams(data: np.ndarray) -> np.ndarray:
    """The hash of the n-gram that begins at each byte."""
    n = max(0, len(data) - ORDER + 1)
    classes, out = CLASSES[data].astype(np.int32), np.zeros(n, np.int32)
    for k in range(ORDER):
        out = out << CLASS_BITS | classes[k:k + n]
    return out


def within_texts(bounds: np.ndarray, n: int) -> np.ndarray:
    """Which of the n-grams that begin at the first ``n`` bytes don't reach into the next text."""
    out = np.ones(n + ORDER, bool)
    for k in range(1, ORDER):
        out[np.maximum(bounds[1:] - k, bounds[:-1])] = False
    return out[:n]


def count_ngrams(documents: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the texts of all documents: ngram, count. Every task sends its own sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << ORDER * CLASS_BITS, np.int32)
        for part in slices(batches, "text"):
            data, bounds = utf8(part.column("text"))
            found = ngrams(data)
            which, times = np.unique(found[within_texts(bounds, len(found))], return_counts=True)
            counts[which] += times
        which = np.flatnonzero(counts)
        for at in range(0, len(which), 1 << 16):
            some = which[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some].astype(np.int64))], names=["ngram", "count"])

    return documents.select("text").mapInArrow(run, "ngram int, count long").groupBy("ngram").agg(F.sum("count").alias("count"))


@dataclass
class NgramModel:
    """Sorted n-gram hashes with their log2 probabilities, and what an unseen n-gram falls back on."""

    hashes: np.ndarray
    logs: np.ndarray
    backoff: np.ndarray  # weight of the shorter n-gram, by the classes before the last one
    shorter: np.ndarray  # probability of every n-gram one class shorter
    words: int = 0  # in all documents, about: places where white space ends

    @staticmethod
    def fit(hashes: np.ndarray, counts: np.ndarray) -> NgramModel:
        """Modified Kneser-Ney estimates; ``hashes`` must be sorted and distinct.

        Shorter n-grams count the different classes seen before them. Three
        discounts per order follow from how many n-grams have counts 1 to 4.
        """
        levels = [(hashes, counts.astype(np.float64))]
        for n in range(ORDER - 1, 0, -1):
            levels.append(tuple(np.unique(levels[-1][0] & (1 << n * CLASS_BITS) - 1, return_counts=True)))
        lower = np.full(1, 1.0 / (1 << CLASS_BITS))  # of any class, before anything is known
        for n, (keys, seen) in enumerate(reversed(levels), 1):
            r = [max(1, int((seen == k).sum())) for k in range(1, 5)]
            y = r[0] / (r[0] + 2 * r[1])
            discount = np.clip([0, *(k - (k + 1) * y * r[k] / r[k - 1] for k in (1, 2, 3))], 0, [0, 0.95, 1.9, 2.85])
            taken = discount[np.minimum(seen, 3).astype(int)]
            contexts = 1 << (n - 1) * CLASS_BITS
            before = keys >> CLASS_BITS
            total = np.bincount(before, seen, contexts)
            freed = np.bincount(before, taken, contexts)
            backoff = np.where(total > 0, freed / np.maximum(total, 1), 1)
            wider = np.broadcast_to(lower, (1 << CLASS_BITS,)) if n == 1 else lower
            mass = (seen - taken) / total[before] + backoff[before] * wider[keys & len(wider) - 1]
            if n == ORDER:
                return NgramModel(keys, np.log2(mass).astype(np.float32), backoff.astype(np.float32), lower.astype(np.float32))
            spread = backoff.reshape(-1, contexts >> CLASS_BITS or 1, 1) * wider.reshape(1, -1, 1 << CLASS_BITS)
            lower = spread.reshape(-1)
            lower[keys] = mass
        raise AssertionError("unreachable")

    def table(self) -> np.ndarray:
        """The log2 probability of every possible n-gram."""
        size = 1 << CLASS_BITS
        out = self.backoff.reshape(size, -1, 1) * self.shorter.reshape(1, -1, size)
        out = np.log2(np.maximum(out, LEAST, out=out), out=out).reshape(-1)
        out[self.hashes] = self.logs
        return out


def fit_ngrams(documents: DataFrame) -> NgramModel:
    """Count in Spark and estimate from the sums: one row for each n-gram seen, 2 ** 24 at most."""
    counts = count_ngrams(documents).toArrow().sort_by("ngram")
    hashes, times = counts["ngram"].to_numpy().astype(np.int64), counts["count"].to_numpy()
    model, space = NgramModel.fit(hashes, times), CLASSES[ord(" ")]
    last, before = hashes & (1 << CLASS_BITS) - 1, hashes >> CLASS_BITS & (1 << CLASS_BITS) - 1
    model.words = int(times[(before == space) & (last != space)].sum())
    return model


def text_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """For each text: words, their characters, symbols, lines seen before in it, and words in repeated 3-word runs."""
    starts, ends, first = words(data, bounds)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
    hashes = SpanHashes(data)
    # Lines: from each text's begin or line feed to the next line feed or its end.
    feeds = np.flatnonzero(data == 0x0A)
    begins = np.sort(np.concatenate([bounds[:-1], feeds + 1]))
    line_first = np.concatenate([[0], np.cumsum(1 + np.diff(np.searchsorted(feeds, bounds)))])
    stops = np.sort(np.concatenate([bounds[1:], feeds]))
    full = np.searchsorted(starts, begins) < np.searchsorted(starts, stops)
    text_of_line = owners(line_first)[full]
    again = repeated(hashes.of(begins[full], stops[full]), text_of_line)[0]
    # Runs of three words.
    text_of_word, word = owners(first), hashes.of(starts, ends)
    covered = np.zeros(len(word), bool)
    if len(word) > 2:
        run = mix(mix(word[:-2]) * np.uint64(3) + word[1:-1]) * np.uint64(5) + word[2:]
        inside = np.flatnonzero(text_of_word[:-2] == text_of_word[2:])
        twice = inside[repeated(run[inside], text_of_word[inside])[1]]
        for k in range(3):
            covered[twice + k] = True
    n = len(bounds) - 1
    return {
        "n_words": np.diff(first),
        "word_chars": per_text(starts_character(data) & ~WHITE_SPACE[data]),
        "n_symbols": per_text(np.isin(data, list(SYMBOLS))),
        "n_dup_lines": np.bincount(text_of_line[again], minlength=n),
        "n_repeat_words": np.bincount(text_of_word[covered], minlength=n),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def spelled_bits(table: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bits that spelling takes before each byte, from the first text on. The first bytes of a text are free."""
    found = ngrams(data)
    out = np.zeros(len(data) + 1)
    out[len(out) - len(found):] = np.where(within_texts(bounds, len(found)), -table[found], 0)
    return np.cumsum(out, out=out)


def word_pairs(data: np.ndarray, bounds: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and spelled bits (whole ones, 255 at most) of every two neighbouring words."""
    starts, ends, first = words(data, bounds)
    text, word = owners(first), SpanHashes(data).of(starts, ends)
    pair = np.flatnonzero(text[:-1] == text[1:])
    spelled = bits[ends[pair + 1]] - bits[starts[pair]]
    return mix(mix(word[pair]) * np.uint64(3) + word[pair + 1]), text[pair], np.minimum(np.rint(spelled), 255).astype(np.uint8)


def spoken_words(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many words of each text have a letter or digit; any character beyond ASCII counts as one."""
    starts, ends, first = words(data, bounds)
    letters = np.concatenate([[0], np.cumsum(SPOKEN[data])])
    return np.diff(np.concatenate([[0], np.cumsum(letters[ends] > letters[starts])])[first])


def savings(pair: np.ndarray, doc: np.ndarray, spelled: np.ndarray, total: int) -> np.ndarray:
    """Bits that each pair saves because other documents have it. Equal pairs of a document must stand together."""
    order = np.argsort(pair, kind="stable")
    pair, doc = pair[order], doc[order]
    new = np.append(True, pair[1:] != pair[:-1])
    own = new | np.append(True, doc[1:] != doc[:-1])
    size = lambda begins: (lambda n: np.repeat(n, n))(np.diff(np.append(np.flatnonzero(begins), len(pair))))
    others = size(new) - size(own)
    seen = np.flatnonzero(others)
    out = np.zeros(len(pair))
    out[order[seen]] = np.log2(1 + others[seen] / total * np.exp2(spelled[order[seen]].astype(float)))
    return out


def measure(documents: DataFrame, model: NgramModel, *, keep: list[str]) -> DataFrame:
    """The columns ``keep``, the counts of ``text_counts``, ``bits_per_word`` and ``spelled_bits_per_word``.

    The first is the log2 of the perplexity per word with a letter or digit, the
    second the same if all words are spelled. Both are NULL for texts without words or n-grams. A
    NULL text counts as empty.
    """
    spark = documents.sparkSession
    places = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast([model.hashes, model.logs, model.backoff, model.shorter])
    total = max(1, model.words)
    rates = ("bits_per_word", "spelled_bits_per_word")
    schema = T.StructType([*(documents.schema[c] for c in keep), *(T.StructField(c, T.LongType()) for c in COUNTS), *(T.StructField(c, T.DoubleType()) for c in rates)])

    @releasing
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block of documents: its pairs by bucket, and what is known of the documents themselves."""
        table = NgramModel(*shared.value).table()
        block, held, rows, docs = TaskContext.get().partitionId() << 32, [], [], 0

        def block_rows() -> Iterator[pa.RecordBatch]:
            pair, doc, spelled = (np.concatenate(x) for x in zip(*held, strict=True))
            pair = pair % np.uint64(places) << np.uint64(SENT) | pair >> np.uint64(64 - SENT)
            order = np.argsort(pair, kind="stable")  # gaps between sorted hashes are shorter than hashes
            pair, doc, spelled = pair[order], doc[order], spelled[order]
            edges = np.searchsorted(pair, np.arange(places + 1, dtype=np.uint64) << np.uint64(SENT))
            for p in np.flatnonzero(np.diff(edges)):
                some = slice(edges[p], edges[p + 1])
                gaps = np.diff(pair[some], prepend=np.uint64(int(p) << SENT))
                yield message(p, block, packed(gaps), packed(doc[some].astype(np.uint32)), packed(spelled[some]), None)
            yield message(block % places, block, None, None, None, pa.Table.from_batches(rows))

        for part in slices(batches, "_text"):
            data, bounds = utf8(part.column("_text"))
            bits = spelled_bits(table, data, bounds)
            pair, text, spelled = word_pairs(data, bounds, bits)
            held.append((pair, text + docs, spelled))
            counts = text_counts(data, bounds)
            columns = [*(part.column(c) for c in keep), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS), pa.array(np.diff(bits[bounds])), pa.array(spoken_words(data, bounds))]
            rows.append(pa.RecordBatch.from_arrays(columns, names=[*keep, *COUNTS, "_spelled", "_spoken"]))
            docs += part.num_rows
            if sum(len(x[0]) for x in held) >= BLOCK:
                yield from block_rows()
                block, held, rows, docs = block + 1, [], [], 0
        if rows:
            yield from block_rows()

    @releasing
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the documents of each block save by the pairs of one bucket."""
        blocks, pairs, docs, spelled, first = [], [], [], [], [0]
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["rows"] is not None:
                yield message(row["place"], row["block"], None, None, None, row["rows"])
                continue
            doc = unpacked(row["docs"], np.uint32).astype(np.int64)
            blocks.append(row["block"])
            pairs.append(np.cumsum(unpacked(row["pairs"], np.uint64)))
            docs.append(doc + first[-1])
            spelled.append(unpacked(row["spelled"], np.uint8))
            first.append(first[-1] + int(doc.max()) + 1)
        if not blocks:
            return
        doc = np.concatenate(docs)
        saved = np.bincount(doc, savings(np.concatenate(pairs), doc, np.concatenate(spelled), total))
        saved = np.rint(saved * UNIT).astype(np.uint32)
        for k, block in enumerate(blocks):
            some = saved[first[k]:first[k + 1]]
            which = np.flatnonzero(some)
            if len(which):
                yield message(block % places, block, split_bytes(some[which]), split_bytes(np.diff(which, prepend=0).astype(np.uint32)), None, None)

    def conclude(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up what each document saves."""
        known, answers = {}, {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["rows"] is not None:
                known[row["block"]] = row["rows"]
            else:
                answers.setdefault(row["block"], []).append((row["docs"], row["pairs"]))
        for block, rows in known.items():
            table = pa.ipc.open_stream(rows).read_all()
            saved = np.zeros(table.num_rows, np.int64)
            for docs, some in answers.pop(block, []):
                saved[np.cumsum(join_bytes(docs, np.uint32), dtype=np.int64)] += join_bytes(some, np.uint32)
            n, spoken, spelled = (table[c].to_numpy() for c in ("n_words", "_spoken", "_spelled"))
            bits = spelled + (np.maximum(n - 1, 0) - saved / UNIT) / 2  # one bit tells whether a pair is spelled
            for name, x in zip(rates, (bits, spelled), strict=True):
                table = table.append_column(name, pa.array(x / np.maximum(spoken, 1), mask=(n == 0) | (spelled == 0)))
            yield from table.select(schema.names).to_batches()

    sent = "place int, block long, pairs binary, docs binary, spelled binary, rows binary"
    asked = documents.select(*keep, F.col("text").alias("_text")).mapInArrow(ask, sent)
    answered = asked.repartitionById(places, F.col("place")).mapInArrow(answer, sent)
    return answered.repartitionById(places, F.col("place")).mapInArrow(conclude, schema)


def packed(values: np.ndarray) -> bytes:
    """Compressed values, after their size in bytes."""
    return values.nbytes.to_bytes(8) + pa.compress(split_bytes(values), codec="zstd", asbytes=True)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    return join_bytes(pa.decompress(data[8:], int.from_bytes(data[:8]), codec="zstd", asbytes=True), dtype)


def message(place: int, block: int, pairs: bytes | None, docs: bytes | None, spelled: bytes | None, rows: pa.Table | bytes | None) -> pa.RecordBatch:
    """One row on its way to the bucket ``place``: pairs or savings of a block's documents, or their other columns."""
    if isinstance(rows, pa.Table):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as stream:
            stream.write_table(rows.combine_chunks())
        rows = sink.getvalue().to_pybytes()
    return pa.RecordBatch.from_arrays([pa.array([int(place)], pa.int32()), pa.array([block], pa.int64()), *(pa.array([x], pa.binary()) for x in (pairs, docs, spelled, rows))],
                                      names=["place", "block", "pairs", "docs", "spelled", "rows"])


def judge(measured: DataFrame) -> DataFrame:
    """Add base_failed (too short, or mostly repeated runs) and kept (also within its language's perplexity band).

    A band runs from the lower quartile to the upper one of the language's
    documents that pass the base rules, and BAND times their distance further on
    both sides. Other documents that quote a text make it easy to foretell,
    whether it is good or poor. So its spelling must lie within a band by
    itself, and with known pairs it must not exceed a second upper edge. NULL is
    a language of its own. A text without perplexity fails the base rules.
    """
    base = measured.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    quartiles = base.where(~F.col("base_failed")).groupBy(F.col("lang").alias("_lang")).agg(
        F.percentile_approx("spelled_bits_per_word", [0.25, 0.75]).alias("s"), F.percentile_approx("bits_per_word", [0.25, 0.75]).alias("q")
    )
    edge = BAND * (F.col("s")[1] - F.col("s")[0])
    bands = quartiles.select("_lang", (F.col("s")[0] - edge).alias("lowest_bits"), (F.col("q")[1] + edge).alias("highest_bits"), (F.col("s")[1] + edge).alias("highest_spelled_bits"))
    joined = base.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")  # a row per language
    usual = F.col("spelled_bits_per_word").between(F.col("lowest_bits"), F.col("highest_spelled_bits")) & (F.col("bits_per_word") <= F.col("highest_bits"))
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, perplexity and verdict for every document."""
    documents = read_table(spark, tables_dir, "documents")
    measured = measure(documents, fit_ngrams(documents), keep=["doc_id", "lang"]).checkpoint()  # read twice: bands, verdicts
    return judge(measured)
