"""Ranking helpers: whole-table ranks and salted per-group top-k."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewlens.operators.ranking import global_positions, top_k, top_k_per_group

from tests.helpers import rows_of


def test_whole_table_rank_matches_sorted_order(spark):
    # Made-up counts with ties and a null key.
    rows = [(f"k{i % 37}", i % 5) for i in range(500)] + [(None, 4), (None, 4)]
    df = spark.createDataFrame(rows, "key string, n int").groupBy("key").agg(F.sum("n").alias("total"))
    order = [F.col("total").desc(), F.col("key").asc_nulls_last()]
    got = rows_of(top_k(df.repartition(7), order, None))
    expected = sorted(rows_of(df), key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert got == [(i + 1, *r) for i, r in enumerate(expected)]
    assert rows_of(top_k(df, order, 5)) == got[:5]


def test_positions_are_dense_across_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(9)
    got = sorted(rows_of(global_positions(df, ["v"])))
    assert got == [(v, v) for v in range(1000)]


def test_salted_top_k_equals_plain_window(spark):
    # Made-up groups: one holds most rows, with ties on the order value.
    rows = [("big", f"b{i:04d}", i % 11) for i in range(3000)] + [("small", f"s{i}", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, item string, score int")
    order = [F.col("score").desc(), F.col("item").asc()]
    salted = top_k_per_group(df, ["g"], order, 4, salt_col="item", salt_buckets=8)
    window = Window.partitionBy("g").orderBy(*order)
    plain = df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= 4)
    assert sorted(rows_of(salted)) == sorted(rows_of(plain))
