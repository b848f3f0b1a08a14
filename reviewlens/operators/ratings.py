"""Analyses over time: reviewer retention, rating drift per city, review surges.

``review_ratings`` holds the stars given with reviews, apart from the reviews
themselves; a rating is a distinct (review_id, stars) pair with stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import epoch_seconds
from reviewlens.functions.listing import city_key
from reviewlens.operators.reviews import review_year_column


def _ratings(review_ratings: DataFrame) -> DataFrame:
    return review_ratings.where(F.col("stars").isNotNull()).select("review_id", "stars").distinct()


def mean_stars(review_ratings: DataFrame) -> DataFrame:
    """Mean stars of every rated review; a repeated rating counts once."""
    return _ratings(review_ratings).groupBy("review_id").agg(F.avg("stars").alias("stars"))


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """How many reviewers of each first year still write in later years.

    A user's years are gathered as a small set before anything else, so an
    author of very many reviews costs no more than others.
    """
    dated = reviews.select("user_id", review_year_column().alias("year")).where(F.col("user_id").isNotNull() & F.col("year").isNotNull())
    years = dated.groupBy("user_id").agg(F.collect_set("year").alias("years"))
    active = years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("review_year"))
    counts = active.groupBy("cohort_year", "review_year").agg(F.count(F.lit(1)).alias("active_users"))
    first = F.when(F.col("review_year") == F.col("cohort_year"), F.col("active_users"))
    return counts.withColumn("cohort_users", F.max(first).over(Window.partitionBy("cohort_year"))).select(
        "cohort_year", "review_year", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def rating_drift_by_city(businesses: DataFrame, reviews: DataFrame, review_ratings: DataFrame) -> DataFrame:
    """Change of each city's mean listing rating from one year to the next.

    A listing counts once per year with the mean of its ratings, however many
    it got.
    """
    dated = reviews.select("review_id", "business_id", review_year_column().alias("review_year"))
    dated = dated.where(F.col("business_id").isNotNull() & F.col("review_year").isNotNull()).distinct()
    listings = dated.join(_ratings(review_ratings), "review_id").groupBy("business_id", "review_year").agg(F.avg("stars").alias("stars"))
    cities = businesses.select("business_id", city_key("city").alias("city")).distinct()
    yearly = listings.join(cities, "business_id").groupBy("city", "review_year").agg(F.avg("stars").alias("avg_stars"))
    year_before = Window.partitionBy("city").orderBy("review_year").rangeBetween(-1, -1)
    return (
        yearly.withColumn("previous_avg_stars", F.first("avg_stars").over(year_before))
        .where(F.col("previous_avg_stars").isNotNull())
        .select("city", "review_year", "avg_stars", "previous_avg_stars", (F.col("avg_stars") - F.col("previous_avg_stars")).alias("change"))
    )


def review_surges(reviews: DataFrame, review_ratings: DataFrame, least: int = 3, times: int = 3, weeks: int = 12) -> DataFrame:
    """Weeks with at least ``least`` reviews and over ``times`` the mean of the ``weeks`` before.

    Weeks start on Monday, UTC.  Ratings of the week are set against those of
    all earlier weeks; a review stored under several weeks counts among the
    earlier ones from the first of them on.
    """
    # Day 0 was a Thursday, three days after a Monday.
    week = F.floor((F.floor(epoch_seconds("review_date") / 86400) + 3) / 7)
    dated = reviews.select("business_id", "review_id", week.alias("week")).where(F.col("business_id").isNotNull() & F.col("week").isNotNull()).distinct()
    counts = dated.groupBy("business_id", "week").agg(F.count(F.lit(1)).alias("review_count"))
    rated = dated.join(_ratings(review_ratings), "review_id")
    in_week = rated.groupBy("business_id", "week").agg(F.avg("stars").alias("avg_stars"))
    first = rated.groupBy("business_id", "review_id", "stars").agg(F.min("week").alias("week"))
    fresh = first.groupBy("business_id", "week").agg(F.sum("stars").alias("fresh_stars"), F.count(F.lit(1)).alias("fresh_ratings"))
    key = ["business_id", "week"]
    by_week = Window.partitionBy("business_id").orderBy("week")
    usual, earlier = by_week.rangeBetween(-weeks, -1), by_week.rangeBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("review_count").over(usual), F.lit(0))
    return (
        counts.join(in_week, key, "left")
        .join(fresh, key, "left")
        .withColumn("before", before)
        .withColumn("earlier_avg_stars", F.sum("fresh_stars").over(earlier) / F.sum("fresh_ratings").over(earlier))
        .where((F.col("review_count") >= least) & (F.col("review_count") * weeks > F.col("before") * times))
        .select(
            "business_id",
            F.date_from_unix_date((F.col("week") * 7 - 3).cast("int")).alias("week_start"),
            "review_count",
            (F.col("before") / weeks).alias("usual_count"),
            "avg_stars",
            "earlier_avg_stars",
        )
    )
