import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions.messages import canonical_uuid, decode_messages
from landfall.sources.tables import read_table
from tests.json_dialect import decode_message

# Made-up lines for the test, many deliberately malformed, with their expected
# (id, name, location), or None when rejected.
CASES = [
    ('{"name":"a"}', (None, "a", None)),
    ('{"name":"a","location":null}', (None, "a", None)),
    ("{}", (None, None, None)),
    ('{"NAME":"a","extra":1}', (None, None, None)),
    ('{"name":"a","name":"b"}', (None, "b", None)),
    ('{"name":12,"location":true}', (None, "12", "true")),
    ("{name:'a'}", (None, "a", None)),
    ('{"id":"ABCDEF01-0000-4000-8000-00000000000A"}', ("abcdef01-0000-4000-8000-00000000000a", None, None)),
    ('{"id":"1-2-3-4-5"}', ("00000001-0002-0003-0004-000000000005", None, None)),
    ('  {"name":"a"}\t', (None, "a", None)),
    ('{"name":"  spaced  "}', (None, "  spaced  ", None)),
    ('{"name":"Šumava 東区"}', (None, "Šumava 東区", None)),
    ('{"id":"nope"}', None),
    ('{"id":"123456789-0-0-0-0"}', None),
    ('{"id":12}', None),
    ('{"name":{"a":1}}', None),
    ('{"location":["UK"]}', None),
    ("{name:a}", None),
    ('{"name":"a"} x', None),
    ('{"name":"a"}{"name":"b"}', None),
    ('{"name":"a"', None),
    ('[{"name":"a"}]', None),
    ("null", None),
    ("42", None),
    ('"text"', None),
    (" ", None),
    ("", None),
    ('{"name":"a"}, {"name":"b"}', None),
    ('{"name":NaN}', None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "i int, value string")
    out = decode_messages(df, "value").select("i", "msg.ok", "msg.id", "msg.name", "msg.location", "msg.reason")
    return {r.i: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_fixture_cases(decoded, i):
    line, want = CASES[i]
    row = decoded[i]
    if want is None:
        assert not row.ok and row.reason
    else:
        assert row.ok and row.reason is None
        assert (row.id, row.name, row.location) == want


def test_null_text_is_not_ok(spark):
    df = spark.createDataFrame([(None,)], "value string")
    r = decode_messages(df).select("msg.*").first()
    assert r.ok is False and r.reason is None


def test_canonical_uuid(spark):
    r = spark.createDataFrame([("A-b-C-d-E",), ("x",), (None,)], "v string").select(
        canonical_uuid(F.col("v")).alias("u")).collect()
    assert [x.u for x in r] == ["0000000a-000b-000c-000d-00000000000e", None, None]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_landing_lines_match_brute_force(spark, data_dir, sf):
    lines = read_table(spark, os.path.join(data_dir, sf), "landing_lines")
    got = decode_messages(lines).select("value", "msg.ok", "msg.id", "msg.name", "msg.location").collect()
    for r in got:
        want = decode_message(r.value)
        assert (want is not None) == r.ok, r.value
        if want is not None:
            assert (r.id, r.name, r.location) == want, r.value


keys = st.sampled_from(["id", "name", "location", "other"])
scalars = st.one_of(st.none(), st.text(max_size=8), st.integers(-5, 5), st.booleans())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(keys, scalars), max_size=4), st.booleans())
def test_accepted_plus_rejected_is_input(spark, pairs, single):
    import json

    def render(k, v):
        return (f"'{k}'" if single else json.dumps(k)) + ":" + json.dumps(v)

    line = "{" + ",".join(render(k, v) for k, v in pairs) + "}"
    df = spark.createDataFrame([(line,), (line + " tail",)], "value string")
    rows = decode_messages(df).select("msg.ok", "msg.name").collect()
    assert rows[1].ok is False
    want = decode_message(line)
    assert rows[0].ok == (want is not None)
    if want is not None:
        assert rows[0].name == want[1]
