"""Several named outputs from one pass over the input.

Each row gets the list of tags whose condition it meets and is exploded into
one row per tag, so every output comes from a single evaluation of the
(possibly expensive) decoding. ``split_by_tag`` then returns one frame per
declared tag from a persisted copy, so user code upstream is not rerun per
output; the caller releases it with ``unpersist``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_rows(df: DataFrame, tags: Mapping[str, Column], tag_col: str = "tag") -> DataFrame:
    """One row per (input row, tag whose condition holds); rows meeting no tag vanish."""
    tag_array = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in tags.items()]),
        lambda t: t.isNotNull(),
    )
    return df.select(F.explode(tag_array).alias(tag_col), "*")


class TaggedOutputs:
    """Frames of a tagged frame, one per declared tag."""

    def __init__(self, tagged: DataFrame, declared: list[str], tag_col: str = "tag"):
        self._tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
        self._declared = list(declared)
        self._tag_col = tag_col

    def __getitem__(self, tag: str) -> DataFrame:
        if tag not in self._declared:
            raise KeyError(f"undeclared output tag {tag!r}; declared: {self._declared}")
        return self._tagged.where(F.col(self._tag_col) == tag)

    def tags(self) -> list[str]:
        return list(self._declared)

    def all(self) -> DataFrame:
        return self._tagged

    def unpersist(self) -> None:
        self._tagged.unpersist()


def split_by_tag(df: DataFrame, tags: Mapping[str, Column], tag_col: str = "tag") -> TaggedOutputs:
    """Tag ``df`` once and return its outputs by tag name; an undeclared name is an error."""
    return TaggedOutputs(tag_rows(df, tags, tag_col), list(tags), tag_col)
