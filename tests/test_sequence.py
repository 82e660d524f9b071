import random

import pytest
from pyspark.sql import functions as F

from landfall.operators.sequence import chunk_of, running_max


@pytest.mark.parametrize("chunk", [1, 3, 50, 1000])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_max_equals_brute_force(spark, chunk, inclusive):
    rnd = random.Random(7)
    rows = []
    for key in ["hot"] * 300 + ["k1"] * 20 + ["k2"] * 3 + [None] * 5:
        rows.append((key, len(rows) * 3 + rnd.randint(0, 2), rnd.choice([None, rnd.randint(-50, 50)])))
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {(r.k, r.o): r.m for r in running_max(df, ["k"], ["o"], F.col("v"), "m",
                                                 [chunk_of("o", chunk)], inclusive).collect()}
    for k, o, _ in rows:
        prior = [v for k2, o2, v in rows if k2 == k and (o2 < o or (inclusive and o2 == o)) and v is not None]
        assert got[(k, o)] == (max(prior) if prior else None)


def test_hot_key_is_spread_over_tasks(spark):
    # One key holds half of the rows; with small chunks its windows run in many tasks.
    rows = [("hot" if i % 2 == 0 else f"k{i % 50}", i, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = running_max(df, ["k"], ["o"], F.col("v"), "m", [chunk_of("o", 100)])
        parts = out.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
        assert parts > 4
        check = {r.o: r.m for r in out.where(F.col("k") == "hot").collect()}
        assert all(check[o] == (o - 2 if o >= 2 else None) for o in check)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_chunk_of_is_exact(spark):
    values = [-7, -6, -1, 0, 5, 6, (1 << 62) + 3, -(1 << 62) - 3]
    got = [r.c for r in spark.createDataFrame([(v,) for v in values], "o long").select(
        chunk_of("o", 6).alias("c")).collect()]
    assert got == [v // 6 for v in values]


def test_plain_join_for_non_null_keys_gives_the_same_result(spark):
    rows = [(f"k{i % 7}", i, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    a = running_max(df, ["k"], ["o"], F.col("v"), "m", [chunk_of("o", 9)]).collect()
    b = running_max(df, ["k"], ["o"], F.col("v"), "m", [chunk_of("o", 9)], keys_not_null=True).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
