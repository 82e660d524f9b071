"""Decoding JSON text into a record type that the caller declares.

The type is an ordinary ``StructType``. A line fits it when, trimmed, it is
exactly one JSON object (in the lenient dialect of
:mod:`landfall.functions.messages`) whose fields can be read as declared:

* text takes any scalar, numbers and booleans as their JSON text;
* integers take whole numbers in the type's range, exactly, also if quoted;
* TIMESTAMP takes an ISO-8601 date and time with ``Z`` or an offset (without
  one it is read as UTC), TIMESTAMP_NTZ one without an offset, and DATE a
  ``yyyy-MM-dd``; none of them depends on the session time zone;
* a text field made by :func:`local_time` takes an ISO-8601 time of day;
* arrays, maps and structs take what a VARIANT casts to them.

Absent fields get their default, else NULL; an explicit null stays NULL.
Neither is accepted where the type says ``nullable=False``. Keys are
case-sensitive, unknown keys are ignored and a repeated key keeps its last value.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.messages import JSON_OPTIONS, REASON_BLANK, REASON_NOT_ONE_OBJECT
from landfall.functions.staging import with_column_once
from landfall.functions.temporal import parse_iso_instant

# ISO-8601 without a zone: date and time, date, time of day.
LOCAL_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"
LOCAL_DATE = r"^\d{4}-\d{2}-\d{2}\z"
LOCAL_TIME = r"^([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?\z"
WHOLE = r"^-?\d+\z"
DECIMAL = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
CONTAINERS = (T.StructType, T.ArrayType, T.MapType)


def local_time(name: str, nullable: bool = True) -> T.StructField:
    """A field for times of day, kept as their ISO-8601 text."""
    return T.StructField(name, T.StringType(), nullable, {"format": "time"})


def _read(value: Column, field: T.StructField) -> Column:
    """A VARIANT as the field's type, NULL where it can't be read so."""
    kind = field.dataType
    if isinstance(kind, CONTAINERS):
        return F.try_variant_get(value, "$", kind.simpleString())
    text = F.when(~F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), F.try_variant_get(value, "$", "string"))
    matching = lambda pattern: F.when(text.rlike(pattern), text)
    if field.metadata.get("format") == "time":
        return matching(LOCAL_TIME)
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampType):
        return parse_iso_instant(text)["instant"]
    patterns = {T.TimestampNTZType: LOCAL_DATE_TIME, T.DateType: LOCAL_DATE, T.BooleanType: r"^(true|false)\z"}
    pattern = next((p for t, p in patterns.items() if isinstance(kind, t)), WHOLE if isinstance(kind, T.IntegralType) else DECIMAL)
    return matching(pattern).try_cast(kind)


def decode_records_as(df: DataFrame, text_col: str, record_type: T.StructType,
                      defaults: Mapping[str, Any] | None = None, out: str = "msg") -> DataFrame:
    """Add a struct ``out`` with ``ok``, ``reason`` (NULL when ok) and ``record``, of the declared type."""
    unknown = {*(defaults or {})} - {*record_type.names}
    if unknown:
        raise ValueError(f"defaults for fields that the type lacks: {sorted(unknown)}")
    # A key appended after the text: seen last and second, it proves that the text was one complete value.
    sentinel = f"end_{uuid.uuid4().hex}"
    parsed_type = T.ArrayType(T.StructType([*(T.StructField(f.name, T.VariantType()) for f in record_type), T.StructField(sentinel, T.BooleanType())]))
    text = F.col(text_col)
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{sentinel}":true}}]'))
    parsed, read = f"__{out}_parsed", f"__{out}_read"
    staged = with_column_once(df, parsed, F.from_json(wrapped, parsed_type, JSON_OPTIONS))
    first = F.col(parsed).getItem(0)
    one_object = F.coalesce((F.size(parsed) == 2) & first.isNotNull() & F.col(parsed).getItem(1).getField(sentinel), F.lit(False))

    # Every field is read once: a filter on the outcome must not repeat the work.
    staged = with_column_once(staged, read, F.struct(*(_read(first.getField(f.name), f).alias(f.name) for f in record_type)))
    faults, fields = [], []
    for f in record_type:
        given, value = first.getField(f.name), F.col(read).getField(f.name)
        null = F.coalesce(F.schema_of_variant(given) == "VOID", F.lit(False))
        faults.append(F.when(given.isNotNull() & ~null & value.isNull(), F.lit(f"{f.name} is no {f.metadata.get('format', f.dataType.simpleString())}")))
        if (defaults or {}).get(f.name) is not None:
            value = F.when(given.isNull(), F.lit(defaults[f.name]).cast(f.dataType)).otherwise(value)
        if not f.nullable:
            faults.append(F.when(value.isNull(), F.lit(f"{f.name} is missing")))
        fields.append(value.alias(f.name))
    shape = F.when(~one_object, F.when(text.rlike(r"^\s*\z"), F.lit(REASON_BLANK)).otherwise(F.lit(REASON_NOT_ONE_OBJECT)))
    reason = F.when(text.isNull(), F.lit("NULL text")).otherwise(reduce(F.coalesce, faults, shape))
    staged = staged.withColumn(f"__{out}_reason", reason)
    reason = F.col(f"__{out}_reason")
    record = F.when(reason.isNull(), F.struct(*fields))
    return staged.withColumn(out, F.struct(reason.isNull().alias("ok"), reason.alias("reason"), record.alias("record"))).drop(parsed, read, f"__{out}_reason")
