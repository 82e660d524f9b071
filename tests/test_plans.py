"""Plan shapes that matter at scale, read from ``explain()``."""

import contextlib
import io
import os
from landfall.plans import broker


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(broker.format_iso_instants(spark, os.path.join(data_dir, "sf0.01")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "value" not in read_schema and "headers" not in read_schema


def test_topic_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(broker.broker_topic_scan(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [In(topic" in plan
