"""Running maxima over ordered rows, split so that a hot key never lands in one task.

A window partitioned by a key alone sends all of that key's rows to one task;
one broker partition or one ledger id may hold a large share of all rows. Here
each key's rows are cut into chunks of consecutive order values (for example
``offset div 1_000_000``). The running maximum is then

* a window within each (key, chunk), whose size the chunk bounds;
* plus a carry: the maximum of all earlier chunks of the key, computed by a
  window over one pre-aggregated row per chunk.

Both results are joined on (key, chunk) and combined. The maximum is
associative, so the result equals a single window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def chunk_of(order_col: str, size: int) -> Column:
    """The chunk of an integer order column: floor(order / size), exact for any long.

    ``order - pmod(order, size)`` is a multiple of ``size``, so integer
    division of it is exact, negative values included.
    """
    size = int(size)
    return F.expr(f"(`{order_col}` - pmod(`{order_col}`, {size})) div {size}")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    joined = left.join(right, cond, "left")
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in cols])


def running_max(
    df: DataFrame,
    by: list[str],
    order: list[str],
    value: Column,
    out: str,
    chunk: list[Column],
    inclusive: bool = False,
    keys_not_null: bool = False,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``by`` key that
    come before this row in ``order`` (and the row itself when ``inclusive``).

    ``order`` must be unique within a key, and ``chunk`` must never decrease
    as ``order`` increases within a key. NULL values are ignored; a row with
    no earlier value gets NULL. Callers whose ``by`` columns are never NULL
    pass ``keys_not_null``: the carry then joins on the plain columns, which
    keeps the window's partitioning and saves a second shuffle of the rows.
    """
    return running_maxes(df, by, order, {out: value}, chunk, inclusive, keys_not_null)


def running_maxes(
    df: DataFrame,
    by: list[str],
    order: list[str],
    values: dict[str, Column],
    chunk: list[Column],
    inclusive: bool = False,
    keys_not_null: bool = False,
) -> DataFrame:
    """:func:`running_max` for several values at once, sharing one window, one
    chunk summary and one join."""
    chunk_cols = [f"__chunk{i}" for i in range(len(chunk))]
    tmp = {name: f"__value_{i}" for i, name in enumerate(values)}
    d = df.withColumns({tmp[n]: v for n, v in values.items()}).withColumns(dict(zip(chunk_cols, chunk)))
    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*by, *chunk_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumns({f"{t}_local": F.max(t).over(local_w) for t in tmp.values()})

    summary = d.groupBy(*by, *chunk_cols).agg(*[F.max(t).alias(f"{t}_chunk") for t in tmp.values()])
    carry_w = Window.partitionBy(*by).orderBy(*chunk_cols).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*by, *chunk_cols, *[F.max(f"{t}_chunk").over(carry_w).alias(f"{t}_carry")
                                              for t in tmp.values()])

    if keys_not_null:
        joined = d.join(carry, by + chunk_cols, "left")
    else:
        joined = _null_safe_join(d, carry, by + chunk_cols)
    out = joined.withColumns({n: F.greatest(f"{t}_local", f"{t}_carry") for n, t in tmp.items()})
    return out.drop(*chunk_cols, *[c for t in tmp.values() for c in (t, f"{t}_local", f"{t}_carry")])
