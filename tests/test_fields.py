"""The report of fields that producers send, against an independent reader. Made-up lines cover what the tables lack."""

import os
from collections import defaultdict

import duckdb
import pytest

from landfall.plans.landing import landed_field_report, sent_fields
from tests.json_dialect import Number, loads_exact

TYPES = {type(None): "null", bool: "boolean", str: "string", Number: "number", dict: "object", list: "array"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_brute_force(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    seen = defaultdict(list)
    for source, value, modified in con.execute(f"SELECT source_file, value, file_modified FROM '{folder}/landing_lines.parquet'").fetchall():
        try:
            found = loads_exact(value)
        except (ValueError, IndexError):
            continue
        for key, v in found.items() if isinstance(found, dict) else ():
            seen[str(key), TYPES[type(v)]].append((source, modified.replace(tzinfo=None)))
    want = {(k, t, len(x), len({s for s, _ in x}), min(m for _, m in x), max(m for _, m in x)) for (k, t), x in seen.items()}
    assert {tuple(r) for r in landed_field_report(spark, folder).collect()} == want


def test_odd_keys_and_values(spark):
    cases = {
        '{"a":1,"a":"x","A":null," a ":[]}': {("a", "string"), ("A", "null"), (" a ", "array")},
        "{'é.b':{'c':1,'c':2},\"\":1e3, k:true}": {("é.b", "object"), ("", "number"), ("k", "boolean")},
        '{"n":123456789012345678901234567890,"d":1.50}': {("n", "number"), ("d", "number")},
        "{}": set(), "": set(), "null": set(), "[{}]": set(), '{"a":1} {"a":2}': set(), '{"a":b}': set(), '{"a":1': set(),
    }
    lines = spark.createDataFrame([(text,) for text in [*cases, None]], "value string")
    got = defaultdict(set)
    for r in sent_fields(lines).collect():
        got[r.value].add((r.field, r.json_type))
    assert {text: got[text] for text in cases} == cases
