"""Mixing sources to target weights that change over the course of training.

Each source has a weight that runs in a straight line from the start of
training to its end. The integral of that line is the source's share of all
words. Within a source, documents stand in a random but fixed order; the words
before a document say when the source's cumulative demand reaches it, and
inverting the demand gives its position in training, from 0 to 1. A source in
demand beyond its size starts over, so a document may have several positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1024  # runs of consecutive documents in a source's order


@dataclass(frozen=True)
class Ramp:
    """A source's weight at the start and at the end of training."""

    start: float
    end: float

    @property
    def share(self) -> float:
        return (self.start + self.end) / 2


def targets(sizes: Sequence[int], shares: Sequence[float], *, epochs: float, most_repeats: float) -> list[float]:
    """Words to take from each source: ``epochs`` times all words, dealt by share.

    A source gives at most ``most_repeats`` times its size; what is beyond goes
    to the others by their shares until no source is above its limit.
    """
    left, open_, out = epochs * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        total = sum(shares[i] for i in open_)
        above = {i for i in open_ if left * shares[i] > most_repeats * sizes[i] * total}
        for i in above or open_:
            out[i] = float(most_repeats * sizes[i]) if above else left * shares[i] / total
        if not above:
            break
        left -= sum(out[i] for i in above)
        open_ -= above
    return out


def when_reached(demand: Column, start: Column, end: Column) -> Column:
    """The time by which a source with this ramp has met the given part (0 to 1) of its demand."""
    # The integral of the ramp up to t is start * t + (end - start) * t^2 / 2; solved for t without cancellation.
    met = demand * (start + end)
    return F.when(demand <= 0, 0.0).otherwise(met / (start + F.sqrt(start * start + (end - start) * met)))


def place(documents: DataFrame, ramps: Sequence[Ramp], *, epochs: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """Every document with size, source_size, target and its ``positions`` in training (none if it isn't taken).

    ``ramps`` are dealt in turn to the sources in code point order, NULL last.
    One row per source and slot reaches the driver and is sent to all tasks;
    sources must be as few as weights that people set. Documents aren't
    shuffled. Taken words differ from the target by about one document or one
    slot. A NULL text has size 0. Equal rows have equal positions. Columns of
    these names in ``documents`` are replaced.
    """
    new = ["size", "source_size", "target", "positions"]
    sized = documents.drop(*new).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    order = F.xxhash64("doc_id", "text")
    slot = F.pmod(order, F.lit(SLOTS)).cast("int")
    sums = sized.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("words")).collect()
    names = sorted({r.source for r in sums}, key=lambda x: (x is None, x or ""))
    words = np.zeros((len(names), SLOTS), np.int64)
    for r in sums:
        words[names.index(r.source), r.slot] = r.words
    sizes = [int(x) for x in words.sum(axis=1)]
    used = [ramps[i % len(ramps)] for i in range(len(names))]
    wanted = targets(sizes, [r.share for r in used], epochs=epochs, most_repeats=most_repeats)
    before = np.cumsum(words, axis=1) - words
    rows = [
        (n, s, t, float(r.start), float(r.end), b.tolist(), w.tolist())
        for n, s, t, r, b, w in zip(names, sizes, wanted, used, before, words, strict=True)
    ]
    plan = documents.sparkSession.createDataFrame(
        rows, "source string, source_size long, target double, start double, end double, before array<long>, words array<long>"
    )
    # Columns of the documents may have any of these names, so each side is asked by its own.
    joined = sized.alias("d").join(F.broadcast(plan).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    size, target = F.col("d.size"), F.col("p.target")
    order = F.xxhash64("d.doc_id", "d.text")
    slot = F.pmod(order, F.lit(SLOTS)).cast("int")
    # Documents of a slot are spread over it by further bits of the hash.
    within = F.pmod(F.shiftrightunsigned(order, 20), F.lit(1 << 30)) / float(1 << 30)
    middle = F.get("p.before", slot) + within * (F.get("p.words", slot) - size) + size / 2
    reached = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda k: middle + k * F.col("p.source_size"))
    taken = F.filter(reached, lambda x: x < target)
    positions = F.transform(taken, lambda x: when_reached(x / target, F.col("p.start"), F.col("p.end")))
    return joined.select("d.*", "p.source_size", target, positions.alias("positions"))


def in_training_order(placed: DataFrame) -> DataFrame:
    """A row for each time a document is taken, range-sorted by its ``position``."""
    return placed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position")


#: Weights 3, 1 and 2: the first source fades out, the second is even, the third grows.
RAMPS = (Ramp(4, 2), Ramp(1, 1), Ramp(1, 3))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, sorted by its first position in training; those not taken come last."""
    placed = place(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"), RAMPS)
    taken = (F.size("positions") * F.col("size")).cast("long").alias("taken")
    # The hash divides the documents that have no position, so that they don't end up in one task.
    return placed.select("doc_id", "size", "source_size", "target", taken, "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), F.xxhash64("doc_id")
    )
