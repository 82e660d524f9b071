import os

import duckdb
import pytest

from landfall.plans import landing
from tests.json_dialect import decode_message


def _lines(folder):
    return duckdb.connect().execute(
        f"SELECT source_file, line_number, value FROM '{folder}/landing_lines.parquet'").fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_missing_from_raw_matches_brute_force(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    raw_ids = {r[0] for r in duckdb.connect().execute(
        f"SELECT id FROM '{folder}/raw_messages.parquet' WHERE id IS NOT NULL").fetchall()}
    want = {}
    for f, _, v in _lines(folder):
        msg = decode_message(v)
        if msg and msg[0] is not None and msg[0] not in raw_ids:
            n, first = want.get(msg[0], (0, f))
            want[msg[0]] = (n + 1, min(first, f))
    got = {r.id: (r.lines, r.first_file) for r in landing.missing_from_raw(spark, folder).collect()}
    assert got == want
