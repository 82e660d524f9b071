"""Computing an expensive column exactly once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting their expressions; an expensive expression (a JSON parse,
a regular-expression parse) then runs once in the filter and again in the
projection. A one-row generator is a barrier to that rewrite: a column that
is the output of ``inline(array(struct(...)))`` is computed once, and filters
on it stay above the generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` with ``name`` = ``expr``, evaluated exactly once per row."""
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
