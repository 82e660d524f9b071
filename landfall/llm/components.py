"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS = 1 << 20  # links that one task contracts, about


def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the same vertices as the given ones: each with the smallest that it reaches here, both ways."""
    links = [(x.column("a").to_numpy(), x.column("b").to_numpy()) for x in batches if x.num_rows]
    if not links:
        return
    a, b = map(np.concatenate, zip(*links, strict=True))
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    smaller = list(range(len(ids)))

    def smallest(x: int) -> int:
        while smaller[x] != x:
            smaller[x] = x = smaller[smaller[x]]
        return x

    for x, y in zip(ends[:len(a)].tolist(), ends[len(a):].tolist(), strict=True):
        x, y = smallest(x), smallest(y)
        smaller[max(x, y)] = min(x, y)
    reached = ids[[smallest(x) for x in range(len(ids))]]
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in ((ids, reached), (reached, ids))], names=["a", "b"])


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every vertex of ``links`` (a, b) the smallest vertex that it reaches: vertex, component.

    Tasks first contract the links that they hold, so that a dense group goes
    on with about a link per vertex. Every round, a vertex takes the smallest component among its neighbours'
    and then the one that this component's own vertex has by now, so the rounds
    grow with the logarithm of the longest path. Links are summed up by vertex
    before they are shuffled; nothing reaches the driver but a count.
    """
    given = links.select(F.col("a").cast("long"), F.col("b").cast("long")).checkpoint()
    few = given.coalesce(1 + given.count() // LINKS)
    both = few.mapInArrow(contracted, "a long, b long").distinct().checkpoint()
    state = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "vertex").checkpoint()
    while True:
        near = both.join(state, F.col("b") == F.col("vertex")).groupBy("a").agg(F.min("component").alias("near"))
        step = state.join(near, F.col("vertex") == F.col("a")).select(
            "vertex", F.col("component").alias("old"), F.least("component", "near").alias("new")
        )
        roots = state.select(F.col("vertex").alias("root"), F.col("component").alias("further"))
        jumped = step.join(roots, F.col("new") == F.col("root")).select("vertex", "old", F.least("new", "further").alias("component")).checkpoint()
        state = jumped.select("vertex", "component")
        if jumped.where("old <> component").isEmpty():
            return state
