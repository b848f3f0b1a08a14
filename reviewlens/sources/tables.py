"""Declared schemas of the stored tables and their Parquet readers.

Reading with a declared schema keeps types stable whatever the files say and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("categories", T.StringType()),
    ]
)

# review_date holds epoch seconds as text, e.g. 1347033511.000000; it is kept as
# text because reading it as a timestamp silently turns it into null.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_date", T.StringType()),
    ]
)

REVIEW_RATING_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("stars", T.IntegerType()),
    ]
)

FRIENDSHIP_SCHEMA = T.StructType(
    [
        T.StructField("src_user_id", T.StringType()),
        T.StructField("dst_user_id", T.StringType()),
    ]
)

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "review_ratings": REVIEW_RATING_SCHEMA,
    "friendships": FRIENDSHIP_SCHEMA,
    "raw_lines": RAW_LINE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_ratings")


def friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friendships")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")
