"""Review analyses: decoding, times, distinct reviewers, lengths and rankings.

All of them count every stored row, repeated rows included.  Grouped means
use Spark's ``avg``, which shuffles one (sum, count) pair per key and
partition, so a user or business holding a large share of the rows never
sends its rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import decoded_text, epoch_seconds, iso_utc, text_length, utc_timestamp, utc_year
from reviewlens.operators.ranking import top_k


def with_text_length(reviews: DataFrame, column: str = "text_length") -> DataFrame:
    """Add the decoded body's length in code points (null if undecodable)."""
    return reviews.withColumn(column, text_length(decoded_text("review_text")))


def with_review_time(reviews: DataFrame) -> DataFrame:
    """Add ``epoch_seconds`` and ``review_ts`` (UTC wall clock, no zone)."""
    seconds = epoch_seconds("review_date")
    return reviews.withColumn("epoch_seconds", seconds).withColumn(
        "review_ts", utc_timestamp(F.col("epoch_seconds"))
    )


def review_year_column():
    return utc_year(utc_timestamp(epoch_seconds("review_date")))


def decode_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review with its decoded text."""
    return reviews.select("review_id", decoded_text("review_text").alias("text"))


def review_lengths(reviews: DataFrame) -> DataFrame:
    """One row per review with its decoded length in code points."""
    return reviews.select("review_id", text_length(decoded_text("review_text")).alias("text_length"))


def review_timestamps(reviews: DataFrame) -> DataFrame:
    """One row per review with whole epoch seconds and the UTC timestamp."""
    seconds = epoch_seconds("review_date")
    return reviews.select(
        "review_id",
        seconds.alias("epoch_seconds"),
        utc_timestamp(seconds).alias("review_ts"),
    )


def review_years(reviews: DataFrame) -> DataFrame:
    """One row per review with the UTC calendar year of its time."""
    return reviews.select("review_id", review_year_column().alias("review_year"))


def review_iso_times(reviews: DataFrame) -> DataFrame:
    """One row per review with its time as ``YYYY-MM-DDTHH:MM:SS`` UTC."""
    return reviews.select(
        "review_id", iso_utc(utc_timestamp(epoch_seconds("review_date"))).alias("review_time")
    )


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Every non-null user id that wrote a review, once."""
    return reviews.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def distinct_reviewer_count(reviews: DataFrame) -> DataFrame:
    """Exact number of distinct non-null user ids."""
    return reviews.agg(F.count_distinct("user_id").alias("user_count"))


def avg_review_length(reviews: DataFrame) -> DataFrame:
    """Mean decoded length over reviews whose body decodes."""
    return reviews.agg(F.avg(text_length(decoded_text("review_text"))).alias("avg_length"))


def reviews_per_business(reviews: DataFrame) -> DataFrame:
    """Review rows per business id (null is one group); stored counts ignored."""
    return reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_count"))


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    """Review rows per user id (null is one group)."""
    return reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("review_count"))


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Review rows per UTC year; rows without a valid time form the null year."""
    return (
        reviews.select(review_year_column().alias("review_year"))
        .groupBy("review_year")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def first_last_review(reviews: DataFrame) -> DataFrame:
    """Earliest and latest review time as ISO-8601 UTC text."""
    seconds = epoch_seconds("review_date")
    return reviews.agg(F.min(seconds).alias("lo"), F.max(seconds).alias("hi")).select(
        iso_utc(utc_timestamp("lo")).alias("first_review"),
        iso_utc(utc_timestamp("hi")).alias("last_review"),
    )


def avg_length_per_user(reviews: DataFrame) -> DataFrame:
    """True mean decoded length per user id (null is one group)."""
    return reviews.groupBy("user_id").agg(
        F.avg(text_length(decoded_text("review_text"))).alias("avg_length")
    )


def user_activity(reviews: DataFrame) -> DataFrame:
    """Per non-null user: review rows and mean decoded length, in one pass."""
    return (
        reviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg(text_length(decoded_text("review_text"))).alias("avg_length"),
        )
    )


def pearson(x: str, y: str):
    """Population Pearson r as an aggregate; null when a deviation is zero.

    ``corr`` would raise on a zero variance under ANSI mode, so the ratio
    goes through ``try_divide``.
    """
    return F.try_divide(
        F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)
    )


def activity_length_correlation(reviews: DataFrame) -> DataFrame:
    """Pearson r between users' review counts and their mean lengths."""
    points = user_activity(reviews).where(F.col("avg_length").isNotNull())
    return points.agg(
        F.when(F.count(F.lit(1)) >= 2, pearson("review_count", "avg_length")).alias("pearson_r")
    )


def avg_length_per_year(reviews: DataFrame) -> DataFrame:
    """Review rows and mean decoded length per UTC year."""
    return reviews.groupBy(review_year_column().alias("review_year")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(text_length(decoded_text("review_text"))).alias("avg_length"),
    )


def user_year_activity(reviews: DataFrame) -> DataFrame:
    """Review rows and mean decoded length per non-null user and UTC year."""
    return (
        reviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id", review_year_column().alias("review_year"))
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg(text_length(decoded_text("review_text"))).alias("avg_length"),
        )
    )


def distinct_review_rows(reviews: DataFrame) -> DataFrame:
    """One row per distinct combination of all five columns."""
    return reviews.select("review_id", "user_id", "business_id", "review_text", "review_date").distinct()


def top_businesses(reviews: DataFrame, k: int | None = 10) -> DataFrame:
    """Businesses ranked by review rows, ties by id; null id ranks last among ties."""
    counts = reviews_per_business(reviews)
    order = [F.col("review_count").desc(), F.col("business_id").asc_nulls_last()]
    return top_k(counts, order, k)


def top_reviewers(reviews: DataFrame, k: int | None = 20) -> DataFrame:
    """Users ranked by review rows as ``reviewed``, ties by user id."""
    counts = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviewed"))
    order = [F.col("reviewed").desc(), F.col("user_id").asc_nulls_last()]
    return top_k(counts, order, k)


def review_summary(reviews: DataFrame) -> DataFrame:
    """The headline review answers in one row from one per-user aggregate.

    ``user_count``, ``avg_length``, ``first_review``, ``last_review`` and
    ``pearson_r`` all derive from a single ``groupBy(user_id)``: the overall
    mean length is the sum of per-user sums over the sum of per-user counts,
    and the extremes are extremes of per-user extremes.  Null users take part
    in the length and time answers but are not points of the correlation.
    """
    length = text_length(decoded_text("review_text"))
    seconds = epoch_seconds("review_date")
    per_user = reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(length).alias("length_sum"),
        F.count(length).alias("length_n"),
        F.min(seconds).alias("lo"),
        F.max(seconds).alias("hi"),
    )
    is_user = F.col("user_id").isNotNull()
    is_point = is_user & (F.col("length_n") > 0)
    mean_len = F.try_divide(F.col("length_sum"), F.col("length_n"))
    x = F.when(is_point, F.col("rows").cast("double"))
    y = F.when(is_point, mean_len)
    summary = per_user.agg(
        F.count(F.when(is_user, F.lit(1))).alias("user_count"),
        F.try_divide(F.sum("length_sum"), F.sum("length_n")).alias("avg_length"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.count(x).alias("points"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("r"),
    )
    return summary.select(
        F.col("user_count").cast("long").alias("user_count"),
        F.col("avg_length").cast("double").alias("avg_length"),
        iso_utc(utc_timestamp("lo")).alias("first_review"),
        iso_utc(utc_timestamp("hi")).alias("last_review"),
        F.when(F.col("points") >= 2, F.col("r")).alias("pearson_r"),
    )
