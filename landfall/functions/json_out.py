"""Rendering rows as JSON text, as the project's writer does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.temporal import ISO_INSTANT_FORMAT

# Instants as UTC text with three fraction digits; NULL fields left out.
JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": ISO_INSTANT_FORMAT,
    "ignoreNullFields": "true",
}


MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"  # all that a timestamp holds


def row_json(columns: Sequence[str]) -> Column:
    """One JSON object per row holding exactly the non-NULL ``columns`` by name."""
    return F.to_json(F.struct(*columns), JSON_WRITE_OPTIONS)


def key_fingerprint(columns: Sequence[str]) -> Column:
    """A non-NULL text equal for two rows exactly when they agree on ``columns``
    (NULL agreeing with NULL): the SHA-256 of the columns as JSON with NULLs kept."""
    opts = dict(JSON_WRITE_OPTIONS, ignoreNullFields="false", timestampFormat=MICROSECOND_FORMAT)
    return F.sha2(F.to_json(F.struct(*columns), opts), 256)
