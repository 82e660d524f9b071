"""Conforming rows to the message type: defaults for optional fields, checks for required ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_DEFAULTS = {"location": "UK"}
MESSAGE_REQUIRED = ("id", "name")


def conform(df: DataFrame, defaults: Mapping[str, str] = MESSAGE_DEFAULTS,
            required: Sequence[str] = MESSAGE_REQUIRED) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (conformed, rejected).

    Conformed rows have every required column non-NULL and each NULL default
    column replaced by its default; empty text is a value and is kept.
    Rejected rows are those missing a required column, with ``reason``.
    """
    missing = None
    for c in required:
        m = F.when(F.col(c).isNull(), F.lit(f"missing {c}"))
        missing = m if missing is None else F.coalesce(missing, m)
    ok = df.where(missing.isNull()).withColumns(
        {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()}
    ).select(*df.columns)
    bad = df.where(missing.isNotNull()).withColumn("reason", missing)
    return ok, bad
