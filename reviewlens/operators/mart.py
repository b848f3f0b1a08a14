"""The analysis-ready review table: decoded, dated, rated and stored by year.

A build writes a version of its own and publishes it last, by one small record.
Readers take the latest published version, so a build that fails or is
repeated never leaves them with half a table or with rows twice.  Earlier
versions stay until their owner deletes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import decoded_text, epoch_seconds, utc_timestamp, utc_year
from reviewlens.operators.ratings import mean_stars
from reviewlens.session import work_dir

MART_SCHEMA = (
    "review_id string, user_id string, business_id string, text string, review_time timestamp_ntz, stars double, review_year bigint"
)
REJECTED_SCHEMA = "review_id string, user_id string, business_id string, review_text string, review_date string, reason string"

NO_LISTING, NO_TIME = "no such listing", "no valid time"


def build_review_mart(businesses: DataFrame, reviews: DataFrame, review_ratings: DataFrame, path: str) -> dict[str, int]:
    """Write a new version of the review table under ``path`` and publish it.

    Distinct reviews of a listed business with a valid time are accepted; the
    others are set aside unchanged, with the first reason that applies.
    Returns the numbers of distinct, accepted and rejected rows.  Should they
    not add up, nothing is published and earlier versions stay in force.
    """
    spark = reviews.sparkSession
    # Written once, because three joins read the distinct rows.
    stage = work_dir(spark, "distinct-reviews")
    reviews.distinct().write.parquet(stage)
    rows = spark.read.schema(reviews.schema).parquet(stage)
    # Listings are not made distinct first: both sides of these joins then come
    # straight from a shuffle, and the busiest listing's reviews can be split.
    known = businesses.select("business_id").where(F.col("business_id").isNotNull())
    placed = rows.where(F.col("business_id").isNotNull())
    seconds = epoch_seconds("review_date")

    listed = placed.where(seconds.isNotNull()).join(known, "business_id", "left_semi")
    when = utc_timestamp(seconds)
    accepted = listed.join(mean_stars(review_ratings), "review_id", "left").select(
        "review_id", "user_id", "business_id", decoded_text("review_text").alias("text"), when.alias("review_time"), "stars", utc_year(when).alias("review_year")
    )
    unlisted = placed.join(known, "business_id", "left_anti").select(rows.columns).unionByName(rows.where(F.col("business_id").isNull()))
    undated = placed.where(seconds.isNull()).join(known, "business_id", "left_semi").select(rows.columns)
    rejected = unlisted.withColumn("reason", F.lit(NO_LISTING)).unionByName(undated.withColumn("reason", F.lit(NO_TIME)))

    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    # Gathers each year into few files and splits years too large for one task.
    accepted.hint("rebalance", F.col("review_year")).write.partitionBy("review_year").parquet(f"{path}/{version}/reviews")
    rejected.write.parquet(f"{path}/{version}/rejected")

    counts = {
        "distinct_rows": rows.count(),
        "accepted_rows": _read(spark, f"{path}/{version}/reviews", MART_SCHEMA).count(),
        "rejected_rows": _read(spark, f"{path}/{version}/rejected", REJECTED_SCHEMA).count(),
    }
    if counts["accepted_rows"] + counts["rejected_rows"] != counts["distinct_rows"]:
        raise RuntimeError(f"review table not published, its rows do not add up: {counts}")
    record = [F.lit(version).alias("version"), *(F.lit(n).cast("long").alias(name) for name, n in counts.items())]
    spark.range(1).select(*record).write.mode("append").parquet(f"{path}/published")
    return counts


def read_review_mart(spark: SparkSession, path: str) -> DataFrame:
    """The accepted reviews of the latest published version."""
    return _read(spark, f"{path}/{_latest(spark, path)}/reviews", MART_SCHEMA)


def read_rejected_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The rejected reviews of the latest published version, with reasons."""
    return _read(spark, f"{path}/{_latest(spark, path)}/rejected", REJECTED_SCHEMA)


def _latest(spark: SparkSession, path: str) -> str:
    return spark.read.parquet(f"{path}/published").agg(F.max("version")).first()[0]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
