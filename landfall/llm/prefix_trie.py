"""A trie of all conversations' common beginnings, built by halving depths as van Emde Boas did.

A node is a distinct sequence of first turns. Its name is a 128-bit hash.
Conversations are cut at half their greatest depth. The part above each cut is
hashed, which names the node at the cut; that node is the root of all that
follows below. The upper trie and the forests below the cuts are then cut in
the same way, all of them at once, until single turns are left. So names need
as many steps as the greatest depth has binary digits, not one step per turn.

Sums over subtrees go the other way. What lies between two cuts is added up at
once; then the totals of lower forests are grafted onto the cuts above them,
from the coarsest cuts to the finest.

Only hashes are shuffled, never texts. Conversations of any length are worked
on in blocks of 2^BLOCK turns, and the blocks of one conversation form a
shorter sequence that is named in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.order import in_order

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 12  # binary digits of the number of turns in a block
NAME = "struct<high: bigint, low: bigint>"


def root() -> Column:
    """The name of the node that all conversations start from."""
    return F.expr(f"cast(struct(0, 0) AS {NAME})")


def hashed(*values: Column | str) -> Column:
    """A 128-bit name: two hashes with different seeds."""
    return F.struct(F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low"))


def number_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), turn (a hash of role and text) and words of every row.

    Turns are taken in the order of ``turn``, NULL first, then role, then text.
    A NULL role or text counts as empty, and rows with a NULL conv_id form one
    conversation. Repeated rows are turns of their own.
    """
    full = conversations.select("conv_id", F.col("turn").alias("number"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    words = F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).cast("long")
    return in_order(full, ["conv_id"], [F.col("number").asc_nulls_first(), F.col("role"), F.col("text")],
                    keep={"turn": hashed("role", "text"), "words": words}, place="depth")


def name_prefixes(rows: DataFrame, longest: int, coarser: int = 0) -> DataFrame:
    """Add to every row the name of the sequence that ends with it, the name of the one before it, and its cuts.

    ``rows`` has conv_id, at (from 0) and part (a hash of what stands there).
    ``cuts`` lists the nodes above the row at which a cut put it into the lower
    part, each with the number of binary digits of the depth below the cut.
    """
    digits = min(BLOCK, longest.bit_length())
    rows = rows.withColumn("block", F.shiftright("at", BLOCK)).repartition("conv_id", "block")
    if longest >> BLOCK:
        content = F.struct(F.bit_xor("part.high").alias("high"), F.bit_xor("part.low").alias("low"))
        blocks = name_prefixes(rows.groupBy("conv_id", F.col("block").alias("at")).agg(content.alias("part")), longest >> BLOCK, coarser + BLOCK)
        a, b = rows.alias("a"), blocks.alias("b")
        rows = a.join(b, F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.block") == F.col("b.at"))).select(
            "a.*", F.col("b.above"), F.col("b.cuts"), F.when(F.col("a.at") % (1 << BLOCK) == (1 << BLOCK) - 1, F.col("b.name")).alias("name"))
        rows = rows.repartition("conv_id", "block")
    else:
        rows = rows.select("*", root().alias("above"), F.expr(f"cast(array() AS array<struct<digits: int, name: {NAME}>>)").alias("cuts"),
                           F.expr(f"cast(NULL AS {NAME})").alias("name"))
    for k in reversed(range(digits)):
        half = 1 << k
        within = F.col("at").bitwiseAND(2 * half - 1)
        both = Window.partitionBy("conv_id", "block", F.shiftright("at", k + 1))
        upper = [F.bit_xor(F.when(within < half, F.col(f"part.{x}"))).over(both).alias(f"upper_{x}") for x in ("high", "low")]
        cut = hashed("above.high", "above.low", "upper_high", "upper_low")
        rows = rows.select("*", *upper).withColumn("cut", cut)
        below = F.struct(F.lit(coarser + k).alias("digits"), F.col("cut").alias("name"))
        rows = rows.withColumns({
            "name": F.when(within == half - 1, F.col("cut")).otherwise(F.col("name")),
            "above": F.when(within >= half, F.col("cut")).otherwise(F.col("above")),
            "cuts": F.when(within >= half, F.concat("cuts", F.array(below))).otherwise(F.col("cuts")),
        }).drop("cut", "upper_high", "upper_low")
    return rows.drop("block")


def subtree_sums(nodes: DataFrame, values: list[str], digits: int) -> DataFrame:
    """name and, of every node that isn't childless, the sums of ``values`` over all nodes below it.

    ``nodes`` has name, cuts and the values. A node's total waits for that of
    the nodes a whole cut below it, so there is a step for each binary digit
    of the greatest depth; each node is summed up in one of them.
    """
    total = [F.sum(v).alias(v) for v in values]
    near = nodes.select(F.explode("cuts").alias("cut"), *values).groupBy("cut").agg(*total).select("cut.*", *values).checkpoint()
    done = None
    for k in reversed(range(digits + 1)):
        sums = near.where(F.col("digits") == k).select("name", *values)
        if done is not None:
            grafted = done.select(F.explode("cuts").alias("cut"), *values).where(F.col("cut.digits") == k)
            sums = sums.unionByName(grafted.select("cut.name", *values)).groupBy("name").agg(*total)
        sums = sums.join(nodes.select("name", "cuts"), "name").checkpoint()
        done = sums if done is None else done.unionByName(sums)
    return done.drop("cuts")


def hash_ids(ends: DataFrame) -> DataFrame:
    """name and ends_sha256 of the sorted ids, comma-joined, read one after another and never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()
        row = lambda: pa.RecordBatch.from_pylist([{"high": last[0], "low": last[1], "ends_sha256": state.hexdigest()}])
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("high", "low", "conv_id"))
            for high, low, conv_id in zip(*columns, strict=True):
                if last == (high, low):
                    state.update(b",%d" % conv_id)
                    continue
                if last:
                    yield row()
                last, state = (high, low), hashlib.sha256(b"%d" % conv_id)
        if last:
            yield row()

    rows = ends.where("conv_id IS NOT NULL").select("name.*", "conv_id").repartition("high", "low").sortWithinPartitions("high", "low", "conv_id")
    return rows.mapInArrow(run, "high long, low long, ends_sha256 string").select(F.struct("high", "low").alias("name"), "ends_sha256")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """All nodes of the trie over ``turns`` (conv_id, depth, turn, words; see :func:`number_turns`).

    A row of depth 0 stands for a conversation without turns. Returns per node:
    conv_id (the smallest of its conversations), depth, parent_conv_id,
    n_convs, n_children, n_leaves and saved_tokens (summed over its subtree:
    the words that need no second reading when common beginnings are read
    once), and ends_sha256 of the ids of the conversations that end there. Ids
    that are NULL count as smallest but aren't hashed. Without conversations
    there are no nodes.
    """
    longest = turns.agg(F.max("depth")).first()[0] or 0
    digits = longest.bit_length()
    real = turns.where("depth > 0")
    part = hashed("depth", "turn.high", "turn.low")
    named = name_prefixes(real.select("conv_id", "words", (F.col("depth") - 1).alias("at"), part.alias("part")), longest)
    top = F.array(F.struct(F.lit(digits).alias("digits"), root().alias("name")))
    below = named.select("conv_id", (F.col("at") + 1).alias("depth"), "name", F.col("above").alias("parent"), F.concat(top, "cuts").alias("cuts"), "words")
    first = turns.where("depth <= 1").select("conv_id", F.lit(0).cast("long").alias("depth"), root().alias("name"),
                                             F.expr(f"cast(NULL AS {NAME})").alias("parent"), F.slice(top, 1, 0).alias("cuts"), F.lit(0).cast("long").alias("words"))
    members = below.unionByName(first).checkpoint()

    alike = F.min(F.struct("conv_id", "depth", "parent", "cuts", "words")).alias("node")
    nodes = members.groupBy("name").agg(alike, F.count("*").alias("n_convs")).select("name", "node.*", "n_convs").checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
    }).checkpoint()

    sums = subtree_sums(nodes, ["n_leaves", "saved_tokens"], digits).select("name", F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"))
    ends = members.groupBy("conv_id").agg(F.max(F.struct("depth", "name")).alias("end")).select("conv_id", "end.name")
    parents = nodes.where("n_children > 0").select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "name", "left").join(hash_ids(ends), "name", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("n_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
