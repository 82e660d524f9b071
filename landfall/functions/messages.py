"""Strict decoding of message JSON text into typed columns.

A message is a JSON object with ``id``, ``name`` and ``location``. Producers
are lenient (single quotes, unquoted keys, numbers where text belongs), so the
decoder accepts that dialect but insists on exactly one object per text:

* the text, trimmed of white space, is exactly one JSON object;
* ``id``, ``name`` and ``location`` are each absent, null or a scalar;
* ``id``, when present, is five hyphen-separated hex groups of at most
  8-4-4-4-12 digits. It is returned in canonical form: lower case, each group
  left-padded with zeros.

Keys are case-sensitive, unknown keys are ignored and a repeated key keeps its
last value. Numbers and booleans in a text field become their JSON text.

Everything runs inside the JVM: one ``from_json`` call per text parses the
object together with a sentinel element, which proves that nothing precedes or
follows the object, and reads the fields as VARIANT so that nested values can
be told apart from text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.staging import with_column_once

MESSAGE_FIELDS = ("id", "name", "location")

# Rejection reasons, one wording per cause.
REASON_BLANK = "blank line"
REASON_NOT_ONE_OBJECT = "not exactly one JSON object"
REASON_NESTED = "nested value in id, name or location"
REASON_BAD_ID = "id is not a UUID"

# Lenient JSON dialect of producers; comments and NaN are not JSON and stay out.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
}


# Five hyphen-separated hex groups of 1-8, 1-4, 1-4, 1-4 and 1-12 digits.
UUID_PATTERN = (
    r"^[0-9A-Fa-f]{1,8}-[0-9A-Fa-f]{1,4}-[0-9A-Fa-f]{1,4}"
    r"-[0-9A-Fa-f]{1,4}-[0-9A-Fa-f]{1,12}\z"
)
_GROUP_WIDTHS = (8, 4, 4, 4, 12)


def _pad_groups(c: Column) -> Column:
    # A valid id of 36 characters already has every group at full width.
    parts = F.split(c, "-")
    padded = F.concat_ws("-", *[F.lpad(parts.getItem(i), w, "0") for i, w in enumerate(_GROUP_WIDTHS)])
    return F.lower(F.when(F.length(c) == 36, c).otherwise(padded))


def canonical_uuid(c: Column) -> Column:
    """Lower-case a five-group hex id and left-pad its groups to 8-4-4-4-12.

    Returns NULL for NULL and for text that is not such an id.
    """
    return F.when(c.rlike(UUID_PATTERN), _pad_groups(c))


def is_uuid_text(c: Column) -> Column:
    """True when ``c`` is five hex groups of at most 8-4-4-4-12 digits."""
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def _is_container(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)"), F.lit(False))


def _as_text(v: Column) -> Column:
    return F.variant_get(v, "$", "string")


def _may_nest(text: Column) -> Column:
    return F.coalesce(text.startswith("{") | text.startswith("["), F.lit(False))


def decode_messages(
    df: DataFrame,
    text_col: str = "value",
    out: str = "msg",
    extra_text_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Add a struct column ``out`` decoding the message held in ``text_col``.

    The struct has ``ok`` (boolean), ``reason`` (NULL when ok), the canonical
    ``id``, ``name`` and ``location`` (NULL unless ok), and one column per name
    in ``extra_text_fields`` holding that key's value when it is a JSON string.
    A NULL text is not ok, with reason NULL; callers decide what NULL means.

    The fields are parsed as text, which is cheapest. A nested object or array
    also reads as text, beginning with ``{`` or ``[``; only for such rows is the
    text parsed a second time with VARIANT fields, which tells a nested value
    from a string that merely starts with a bracket.
    """
    # A key appended after the text; a parse that sees it in the second and last
    # element proves the text was one complete value. Drawn for each call, so
    # that no producer can forge it.
    sentinel = f"end_{uuid.uuid4().hex}"
    fields = list(MESSAGE_FIELDS)
    text_schema = "array<struct<{}>>".format(", ".join(
        [f"`{f}`: string" for f in fields]
        + [f"`{f}`: variant" for f in extra_text_fields]
        + [f"`{sentinel}`: boolean"]))
    variant_schema = "array<struct<{}>>".format(", ".join(
        [f"`{f}`: variant" for f in fields] + [f"`{sentinel}`: boolean"]))
    wrapped = F.concat(F.lit("["), F.col(text_col), F.lit(f',{{"{sentinel}":true}}]'))
    parsed_col = f"__{out}_parsed"
    # Parse once, as the output of a one-row generator: Catalyst cannot push a
    # filter on the decoded fields below a generator, so the parse is never
    # copied into a pushed-down filter and runs exactly once per text.
    staged = with_column_once(df, parsed_col, F.from_json(wrapped, text_schema, JSON_OPTIONS))

    p = F.col(parsed_col)
    first = p.getItem(0)
    one_object = (
        F.coalesce(F.size(p) == 2, F.lit(False))
        & first.isNotNull()
        & F.coalesce(p.getItem(1).getField(sentinel), F.lit(False))
    )
    may_nest = _may_nest(first["id"]) | _may_nest(first["name"]) | _may_nest(first["location"])
    second = F.from_json(wrapped, variant_schema, JSON_OPTIONS).getItem(0)
    nested = F.when(
        may_nest,
        F.exists(F.array(second["id"], second["name"], second["location"]), _is_container),
    ).otherwise(F.lit(False))
    # The second parse, for bracketed rows only, is also a generator output so
    # that filters on the result never copy it.
    nested_col = f"__{out}_nested"
    staged = with_column_once(staged, nested_col, nested)
    nested = F.col(nested_col)
    raw_id = first["id"]
    bad_id = raw_id.isNotNull() & ~is_uuid_text(raw_id)
    text = F.col(text_col)
    reason = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(~one_object, F.when(text.rlike(r"^\s*\z"), F.lit(REASON_BLANK)).otherwise(F.lit(REASON_NOT_ONE_OBJECT)))
        .when(nested, F.lit(REASON_NESTED))
        .when(bad_id, F.lit(REASON_BAD_ID))
    )
    # The outcome is computed once per row; ``ok`` and every member read it.
    reason_col = f"__{out}_reason"
    staged = with_column_once(staged, reason_col, reason)
    reason = F.col(reason_col)
    ok = text.isNotNull() & reason.isNull()
    members = [
        ok.alias("ok"),
        reason.alias("reason"),
        F.when(ok & raw_id.isNotNull(), _pad_groups(raw_id)).alias("id"),
        F.when(ok, first["name"]).alias("name"),
        F.when(ok, first["location"]).alias("location"),
    ]
    for f in extra_text_fields:
        v = first[f]
        members.append(
            F.when(ok & (F.schema_of_variant(v) == "STRING"), _as_text(v)).alias(f)
        )
    return staged.withColumn(out, F.struct(*members)).drop(parsed_col, nested_col, reason_col)
