"""Values at the edges of the parsing rules, and results that must not depend on chance."""

from __future__ import annotations

import base64

from pyspark.sql import functions as F

from reviewlens.functions import decoded_text, epoch_seconds, iso_utc, utc_timestamp
from reviewlens.functions.landing import split_fields
from reviewlens.operators.businesses import split_tokens
from reviewlens.operators.graph_algorithms import label_propagation
from reviewlens.operators.joins import orphan_reviews
from reviewlens.operators.landing import load_landing_batch
from reviewlens.sources.files import new_null_marker, read_csv, read_delimited, write_csv, write_delimited
from reviewlens.sources.tables import raw_lines
from reviewlens.operators.sketches import sample_reviews

from tests.helpers import assert_same_rows, rows_of


def _one(spark, value, expression):
    return spark.createDataFrame([(value,)], "v string").select(expression).first()[0]


def test_line_breaks_do_not_end_a_pattern(spark):
    body = base64.b64encode(b"abc").decode()
    assert _one(spark, body + "\u0085", decoded_text("v")) == "abc"
    assert _one(spark, "12\n", epoch_seconds("v")) is None
    tokens = spark.createDataFrame([("b", "abc \n"), ("c", " \n")], "business_id string, name string")
    assert sorted(rows_of(split_tokens(tokens))) == [("b", 0, "abc"), ("b", 1, "\n"), ("c", 0, ""), ("c", 1, "\n")]


def test_impossible_dates_are_null(spark):
    for value in ("1347033511000000", "1347033511000", "99999999999999999999"):
        assert _one(spark, value, iso_utc(utc_timestamp(epoch_seconds("v")))) is None


def test_one_splitting_rule_for_all_lines(spark):
    for mark in ("", "\u0001", "\u0002", "\u00021"):
        assert _one(spark, f'a{mark}\t"b\tc', split_fields("v", "\t")) == [f"a{mark}", '"b\tc']


def test_files_keep_every_text(spark, scratch_dir):
    rows = [("\u0000", None), ("", "NULL"), ("null", '"')]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, f"{scratch_dir}/csv")
    assert_same_rows(rows_of(read_csv(spark, f"{scratch_dir}/csv", df.schema)), rows)
    marker = new_null_marker()
    write_delimited(df, f"{scratch_dir}/tsv", null_value=marker)
    assert_same_rows(rows_of(read_delimited(spark, f"{scratch_dir}/tsv", df.schema, null_value=marker)), rows)


def test_sample_ignores_how_files_are_split(spark, scratch_dir):
    spark.range(20000).select(F.col("id").cast("string").alias("review_id")).repartition(3).write.parquet(f"{scratch_dir}/t")

    def sample():
        return sorted(rows_of(sample_reviews(spark.read.parquet(f"{scratch_dir}/t"), 0.05, 3)))

    first = sample()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert sample() == first and 800 < len(first) < 1200
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_second_batch_is_appended(spark, table_dir, scratch_dir):
    raw = raw_lines(spark, table_dir)
    first = rows_of(load_landing_batch(spark, raw, f"{scratch_dir}/out"))
    tables = ("businesses", "reviews", "friendships", "quarantine")
    once = {t: spark.read.parquet(f"{scratch_dir}/out/{t}").count() for t in tables}
    assert_same_rows(rows_of(load_landing_batch(spark, raw, f"{scratch_dir}/out")), first)
    assert {t: spark.read.parquet(f"{scratch_dir}/out/{t}").count() for t in tables} == {t: 2 * n for t, n in once.items()}


def test_friends_share_a_community(spark):
    pairs = [("a", "b"), ("c", "d"), ("d", "c")] + [("hub", f"x{i}") for i in range(9)]
    got = dict(rows_of(label_propagation(spark.createDataFrame(pairs, "src_user_id string, dst_user_id string"))))
    assert got["a"] == got["b"] and got["c"] == got["d"] and got["a"] != got["c"]
    assert len({got["hub"], *(got[f"x{i}"] for i in range(9))}) == 1


def test_orphans_include_null_ids(spark):
    listings = spark.createDataFrame([("b",), ("b",), (None,)], "business_id string")
    reviews = spark.createDataFrame([("1", "u", "b"), ("2", "u", None), ("3", "u", "z")], "review_id string, user_id string, business_id string")
    assert sorted(r[0] for r in rows_of(orphan_reviews(listings, reviews))) == ["2", "3"]
