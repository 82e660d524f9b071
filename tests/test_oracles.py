"""Each job with a reference SQL statement returns the same multiset of rows as the statement."""

import os

import pytest

from landfall.plans import broker
from tests.conftest import duck_for
from tests.support import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_chunked_scans_match_sql(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    con = duck_for(folder)
    assert_same_rows(spark_rows(broker.offset_gaps(spark, folder, chunk=7)), duck_rows(con, broker.OFFSET_GAPS_SQL))
    assert_same_rows(spark_rows(broker.late_records(spark, folder, chunk=5)), duck_rows(con, broker.LATE_RECORDS_SQL))
