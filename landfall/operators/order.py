"""Places and running sums within a key, however many of the rows one key has.

A window partitioned by a key alone sends all rows of that key to one task.
Here rows are sorted by range instead, so that a large key covers several
partitions and every partition holds a bounded run of it. Places and sums are
first counted within a run. A run that continues a key from the partition
before also needs what came earlier; since neighbouring partitions share at
most one key, there are never more such runs than partitions, and this small
table is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_order(df: DataFrame, by: Sequence[str], order: Sequence[Column], *, keep: dict[str, Column],
             place: str, sums: dict[str, Column] | None = None) -> DataFrame:
    """The columns ``by`` and ``keep`` of every row, its 1-based ``place`` in its key and running ``sums``.

    NULL keys form a key of their own. A sum ignores NULL values and is NULL
    while there is no other. Rows equal in ``by`` and ``order`` are numbered in
    any order. The sorted rows are checkpointed, so the places stay the same
    when a task runs again.
    """
    sums = sums or {}
    keys = [F.col(c) for c in by]
    # Sorted rows get increasing numbers, with the partition in the bits from the 34th on.
    at = F.monotonically_increasing_id().alias("_at")
    rows = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).select(
        *keys, *(value.alias(name) for name, value in keep.items()),
        *(value.alias(f"_value_{name}") for name, value in sums.items()), at)
    rows = rows.withColumn("_run", F.shiftright("_at", 33)).checkpoint()

    run = Window.partitionBy(*by, "_run").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.select("*", F.row_number().over(run).alias("_here"),
                          *(F.sum(f"_value_{name}").over(run).alias(f"_sum_{name}") for name in sums))

    totals = rows.groupBy(*by, "_run").agg(F.count("*").alias("_rows"), *(F.sum(f"_value_{n}").alias(f"_all_{n}") for n in sums))
    earlier = Window.partitionBy(*by).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*by, "_run", F.sum("_rows").over(earlier).alias("_before"),
                            *(F.sum(f"_all_{n}").over(earlier).alias(f"_before_{n}") for n in sums)).where("_before > 0")

    a, b = counted.alias("a"), F.broadcast(carried).alias("b")
    same = F.col("a._run") == F.col("b._run")
    for c in by:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))

    def total(name: str) -> Column:
        here, before = F.col(f"a._sum_{name}"), F.col(f"b._before_{name}")
        return F.coalesce(here + before, here, before).alias(name)

    return a.join(b, same, "left").select(
        *(F.col(f"a.{c}") for c in [*by, *keep]),
        (F.col("a._here") + F.coalesce(F.col("b._before"), F.lit(0))).cast("long").alias(place),
        *(total(name) for name in sums))
