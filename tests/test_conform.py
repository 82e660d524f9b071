import os

from pyspark.sql import functions as F

from landfall.operators.conform import conform
from landfall.plans.raw import raw_table


def test_conform_splits_and_defaults(spark):
    df = spark.createDataFrame(
        [(None, "n", "i"), ("", "n", "i"), (" US", "n", "i"), (None, None, "i"), ("UK", "n", None)],
        "location string, name string, id string")
    ok, bad = conform(df)
    assert sorted(r.location for r in ok.collect()) == ["", " US", "UK"]
    assert sorted(r.reason for r in bad.collect()) == ["missing id", "missing name"]


def test_conform_partitions_the_raw_table(spark, data_dir):
    raw = raw_table(spark, os.path.join(data_dir, "odd"))
    ok, bad = conform(raw)
    assert ok.count() + bad.count() == raw.count()
    assert ok.where(F.col("location").isNull()).count() == 0
