"""Near-duplicate documents: MinHash bands propose pairs, a sequential Bayesian test prunes them, full sets decide.

A document is the set of its runs of words, four long unless the caller says otherwise. Documents with equal sets are
one from the start. Each other set has a signature of one-byte MinHashes, and
signatures that agree on a whole band share a bucket.

Links are sought in two passes, so that no group of copies is paired with
itself. First every set is compared with one random set of each of its
buckets, which joins nearly all of a group. Then only sets that have no
component in common yet are compared. In both passes a pair's signatures are
read batch by batch; the pair is dropped as soon as the posterior probability
of a similarity of 0.8 falls below MISS. What survives is verified on the full
sets.

Copies of one text can be so alike that no signature rules a link out, and yet
not be linked. So sets that the first pass found plausible form a family, and
the second pass brings the full sets of a family together, block by block. A
task decides there on all of its pairs and gives out only links that join two
components, never more than it has sets. Sets of different families, of which
few are plausible, are paired by their buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.components import smallest_reachable
from landfall.llm.texts import LOWER, SpanHashes, mix, owners, slices, utf8, words
from landfall.sources.tables import read_table

RUN = 4  # words in a shingle, by default
SIMILAR = 80  # per cent of the union that must be shared
ROWS, BANDS = 6, 36  # a pair of similarity 0.8 shares no band once in 50,000
HASHES = ROWS * BANDS
BATCH = 24  # signature bytes that the test reads at a time
MISS = 1e-5  # chance at which the test may drop a similar pair
BLOCK = 1000  # sets of a bucket compared in one group
BLOCK_SHINGLES = 1 << 19  # shingles of a family's sets compared in one group
LEADERS = 3  # of a set's buckets' random sets, how many are verified


def shingles(column: pa.Array, length: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of each text, sorted, and the number before each text.

    A text with fewer than ``length`` words has its whole sequence as one, a text without words none.
    """
    data, bounds = utf8(column)
    data = LOWER[data]
    starts, ends, first = words(data, bounds)
    word = SpanHashes(data).of(starts, ends)
    counts = np.diff(first)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(runs)), runs)
    begin = np.arange(len(text)) + np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs)
    hashed = np.zeros(len(text), np.uint64)
    last = first[text + 1] - 1
    for k in range(length):
        more = mix(hashed * np.uint64(31) + word[np.minimum(begin + k, last)])
        hashed = np.where(begin + k <= last, more, hashed)
    order = np.lexsort((hashed, text))
    text, hashed = text[order], hashed[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashed[1:] != hashed[:-1])
    return hashed[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(runs)))])


def signatures(hashed: np.ndarray, first: np.ndarray) -> np.ndarray:
    """HASHES one-byte MinHashes of each set that isn't empty."""
    rng = np.random.default_rng(7)
    salts = rng.integers(0, 2**32, HASHES, dtype=np.uint32)
    factors = rng.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    narrow, begins = (hashed >> np.uint64(32)).astype(np.uint32), first[:-1][np.diff(first) > 0]
    out = np.empty((len(begins), HASHES), np.uint8)
    for k in range(HASHES if len(begins) else 0):
        least = np.minimum.reduceat((narrow ^ salts[k]) * factors[k], begins)
        out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


def describe_sets(documents: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets only) and signature (NULL for empty sets)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashed, first = shingles(part.column("text"), length)
            counts = np.diff(first)
            total = lambda x: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[first])
            keys = np.column_stack([total(mix(hashed)), total(mix(hashed ^ np.uint64(0x5851F42D4C957F2D))), counts.astype(np.uint64)])
            rows = iter(signatures(hashed, first))
            signature = [next(rows).tobytes() if n else None for n in counts]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), pa.array([k.tobytes() for k in keys]), pa.array(signature, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "signature"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, signature binary")


def needed_matches() -> tuple[int, ...]:
    """After 1, 2, ... batches, the fewest agreeing bytes with which a pair goes on.

    From a uniform prior on the similarity s, the posterior after m agreements
    among n is Beta(m + 1, n - m + 1); bytes agree with probability s + (1 - s) / 256.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    agree = grid + (1 - grid) / 256
    fewest = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            density = np.exp(m * np.log(agree) + (n - m) * np.log1p(-agree) + lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1))
            if density[grid >= SIMILAR / 100].sum() >= MISS * density.sum():
                break
        fewest.append(m)
    return tuple(fewest)


FEWEST = needed_matches()


def plausible(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the signature pairs that pass every batch of the test, and their agreeing bytes."""
    left, agreed = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, fewest in enumerate(FEWEST):
        part = slice(k * BATCH, (k + 1) * BATCH)
        agreed = agreed + (a[left, part] == b[left, part]).sum(axis=1)
        go_on = agreed >= fewest
        left, agreed = left[go_on], agreed[go_on]
    return left, agreed


def matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), HASHES)


@F.arrow_udf(T.IntegerType())
def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Agreeing bytes of two signatures, NULL where the test drops the pair."""
    left, agreed = plausible(matrix(a), matrix(b))
    out = np.zeros(len(a), np.int32)
    out[left] = agreed
    return pa.array(out, mask=out == 0)


def buckets(sets: DataFrame) -> DataFrame:
    """doc_id, bucket and the bucket's random set, for buckets that hold two sets at least.

    A bucket is a hash of the band's bytes with the band's number in the last six bits.
    """
    band = lambda k: F.xxhash64(F.substring("signature", k * ROWS + 1, ROWS)).bitwiseAND(-64).bitwiseOR(k)
    rows = sets.select("doc_id", F.explode(F.array(*map(band, range(BANDS)))).alias("bucket"))
    # The random set: the one whose id and bucket hash lowest.
    leader = F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("leader")
    shared = rows.groupBy("bucket").agg(leader, F.count("*").alias("members")).where("members > 1")
    return rows.join(shared, "bucket")


def full_sets(documents: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """The whole shingle sets of the documents in ``ids``: doc_id, members (64-bit hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashed, first = shingles(part.column("text"), length)
            sets = [hashed[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "members"])

    found = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return found.mapInArrow(run, "doc_id long, members binary")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("members").alias(f"set_{name}"))

    @F.arrow_udf(T.BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            shared = len(np.intersect1d(x, y))
            out.append(100 * shared >= SIMILAR * (len(x) + len(y) - shared))
        return pa.array(out, pa.bool_())

    return pairs.join(side("b"), "b").join(side("a"), "a").where(similar("set_a", "set_b")).select("a", "b")


def across_components(members: DataFrame) -> DataFrame:
    """Plausible pairs (a, b) that share a bucket but no component.

    ``members`` has bucket, doc_id, component (here, a family) and signature. Within a bucket,
    the sets outside its commonest component meet all others in blocks of about
    BLOCK, so no task holds a whole bucket. A pair is reported by the first
    band on which it agrees.
    """
    mixed = members.groupBy("bucket").agg(
        F.mode("component", True).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")
    ).where("low <> high").select("bucket", "main", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = members.join(mixed, "bucket").withColumn("outside", F.col("component") != F.col("main"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = rows.select("bucket", "doc_id", "component", "signature", own.alias("own"), "outside",
                        F.explode(F.when(F.col("outside"), everywhere).otherwise(F.array(own))).alias("block"))

    def compare(group: pa.Table) -> pa.Table:
        table = group.combine_chunks()
        column = lambda c: table[c].to_numpy()
        signature, component, ids = matrix(table["signature"].combine_chunks()), column("component"), column("doc_id")
        band = table["bucket"][0].as_py() & 63
        here = np.flatnonzero(column("own") == column("block"))
        out = [np.zeros((0, 2), np.int64)]
        for q in np.flatnonzero(column("outside")):
            other = here[component[here] != component[q]]
            other = other[plausible(np.broadcast_to(signature[q], (len(other), HASHES)), signature[other])[0]]
            same = (signature[other] == signature[q]).reshape(len(other), BANDS, ROWS).all(axis=2)
            other = other[same.argmax(axis=1) == band] if len(other) else other
            out.append(np.column_stack([np.minimum(ids[q], ids[other]), np.maximum(ids[q], ids[other])]))
        pairs = np.unique(np.concatenate(out), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return dealt.groupBy("bucket", "block").applyInArrow(compare, "a long, b long").distinct()


def within_families(sets: DataFrame) -> DataFrame:
    """Links (a, b) between sets of one family that join its components.

    ``sets`` has family, doc_id, component, signature and members. The sets
    outside a family's commonest component meet all others in blocks, so no
    task holds a whole family.
    """
    mixed = sets.groupBy("family").agg(
        F.mode("component", True).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.sum(F.octet_length("members") / 8).alias("shingles"),
    ).where("low <> high").select("family", "main", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    rows = sets.join(mixed, "family").withColumn("outside", F.col("component") != F.col("main"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = rows.select("family", "doc_id", "component", "signature", "members", "outside", own.alias("own"),
                        F.explode(F.when(F.col("outside"), everywhere).otherwise(F.array(own))).alias("block"))

    def compare(group: pa.Table) -> pa.Table:
        table = group.combine_chunks()
        column = lambda c: table[c].to_numpy()
        signature, component, ids = matrix(table["signature"].combine_chunks()), column("component").copy(), column("doc_id")
        data, bounds = utf8(table["members"].combine_chunks())
        starts = bounds[:-1] // 8
        sizes = np.diff(bounds) // 8
        _, shingle = np.unique(data.view(np.uint64), return_inverse=True)
        here, held = column("own") == column("block"), np.zeros(len(shingle), bool)
        links = []
        for q in np.flatnonzero(column("outside")):
            other = np.flatnonzero(here & (component != component[q]))
            other = other[plausible(np.broadcast_to(signature[q], (len(other), HASHES)), signature[other])[0]]
            if not len(other):
                continue
            mine = shingle[starts[q]:starts[q] + sizes[q]]
            held[mine] = True
            shared = np.add.reduceat(held[shingle], starts, dtype=np.int64)[other]
            held[mine] = False
            for k in other[100 * shared >= SIMILAR * (sizes[q] + sizes[other] - shared)]:
                if component[k] != component[q]:
                    links.append((min(ids[q], ids[k]), max(ids[q], ids[k])))
                    component[component == component[k]] = component[q]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return dealt.groupBy("family", "block").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, length: int = RUN) -> DataFrame:
    """Every document with n_shingles, component_id and kept: doc_id, n_shingles, component_id, kept.

    The component of a document is the smallest id that it reaches over links
    between sets of runs of ``length`` words of which SIMILAR per cent are shared. Texts without words
    (NULL, empty, only white space) are linked with nothing. Documents without
    an id are kept and have no component.
    """
    sets = describe_sets(documents, length).checkpoint()
    full = sets.where("signature IS NOT NULL AND doc_id IS NOT NULL")
    groups = full.groupBy(F.col("set_key").alias("key")).agg(F.min("doc_id").alias("first"))
    firsts = full.join(groups, (F.col("set_key") == F.col("key")) & (F.col("doc_id") == F.col("first")))
    distinct = firsts.groupBy("doc_id").agg(F.min("signature").alias("signature"))  # rows may repeat
    members = buckets(distinct).select("bucket", "doc_id", "leader").checkpoint()

    signed = lambda name: distinct.select(F.col("doc_id").alias(name), F.col("signature").alias(f"signature_{name}"))
    stars = members.where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    rated = stars.join(signed("b"), "b").join(signed("a"), "a").select("a", "b", agreement("signature_a", "signature_b").alias("agreed")).where("agreed IS NOT NULL").checkpoint()
    order = Window.partitionBy("b").orderBy(F.desc("agreed"), "a")  # BANDS rows at most
    best = rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LEADERS)
    whole = full_sets(documents, members.select("doc_id").distinct(), length).checkpoint()
    links = verified(best.select("a", "b"), whole).checkpoint()

    reached = lambda edges, name: smallest_reachable(edges).select(F.col("vertex").alias("doc_id"), F.col("component").alias(name))
    families, components = reached(rated, "family"), reached(links, "component")
    related = whole.join(families, "doc_id").join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    inner = within_families(related.join(distinct, "doc_id"))
    placed = members.join(families, "doc_id", "left").select("bucket", "doc_id", F.coalesce("family", "doc_id").alias("component"))
    outer = verified(across_components(placed.join(distinct, "doc_id")).checkpoint(), whole)
    final = smallest_reachable(links.union(inner).union(outer))

    known = groups.join(final, F.col("first") == F.col("vertex"), "left").select("key", F.coalesce("component", "first").alias("reached"))
    out = sets.join(known, F.col("set_key") == F.col("key"), "left")
    alone = F.col("signature").isNull() | F.col("doc_id").isNull()
    out = out.withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("reached")))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by near-duplicate links."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
