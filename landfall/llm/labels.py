"""Choosing the labelled documents that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id's decimal text modulo ``folds``; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def first_by_hash(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` of the given ids, spread evenly and the same in every run."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def texts_of(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The whole texts of the few chosen documents, with the other columns of ``chosen``, in an order that never varies."""
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
    return found.orderBy(F.xxhash64(*found.columns))
