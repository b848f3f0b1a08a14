"""Analyses that join listings with their reviews.

One listing can hold a tenth of all reviews, so the reviews are aggregated
per business (Spark combines map-side) *before* the join whenever the answer
allows it.  The join then sees at most one row per business and key, and no
task carries the hot listing's rows.  Joins carry no broadcast hint:
adaptive execution turns a side into a broadcast once its measured size is
below the threshold, and otherwise plans a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import category_list, city_key, decoded_text, epoch_seconds, iso_utc, text_length, utc_timestamp
from reviewlens.operators.ranking import top_k, top_k_per_group
from reviewlens.operators.reviews import review_year_column

JOIN_COLUMNS = ("business_id", "name", "review_id", "review_date")


def business_reviews(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner join of listing rows and review rows on a non-null business id.

    Repeated rows on either side multiply, as in any inner join.
    """
    listing = businesses.select("business_id", "name").where(F.col("business_id").isNotNull())
    review = reviews.select("business_id", "review_id", "review_date").where(
        F.col("business_id").isNotNull()
    )
    return listing.join(review, "business_id", "inner").select(*JOIN_COLUMNS)


def orphan_reviews(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews whose business id is null or matches no listing."""
    # Both sides come straight from a shuffle, so the busiest listing's
    # reviews can be split over tasks; null ids need no join at all.
    known = businesses.select("business_id").where(F.col("business_id").isNotNull())
    rows = reviews.select("review_id", "user_id", "business_id")
    unmatched = rows.where(F.col("business_id").isNotNull()).join(known, "business_id", "left_anti")
    return unmatched.select("review_id", "user_id", "business_id").unionByName(rows.where(F.col("business_id").isNull()))


def businesses_without_reviews(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct listed business ids that no review mentions."""
    reviewed = reviews.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return (
        businesses.select("business_id")
        .where(F.col("business_id").isNotNull())
        .distinct()
        .join(reviewed, "business_id", "left_anti")
    )


def review_count_mismatch(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listings whose stored review count differs from the review rows present."""
    stored = businesses.groupBy("business_id").agg(F.max("review_count").alias("stored_count"))
    counted = reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("counted")
    )
    joined = stored.join(counted, "business_id", "left").select(
        "business_id",
        F.col("stored_count").cast("int").alias("stored_count"),
        F.coalesce("counted", F.lit(0)).cast("long").alias("counted"),
    )
    return joined.where(
        F.col("stored_count").isNull() | (F.col("stored_count") != F.col("counted"))
    ).withColumn("difference", (F.col("counted") - F.col("stored_count")).cast("long"))


def business_review_stats(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per listed business: reviews, distinct reviewers, mean length, first and last time."""
    length = text_length(decoded_text("review_text"))
    seconds = epoch_seconds("review_date")
    per_business = (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count_distinct("user_id").alias("reviewer_count"),
            F.avg(length).alias("avg_length"),
            F.min(seconds).alias("lo"),
            F.max(seconds).alias("hi"),
        )
    )
    # One listing row's name and city per id; min of the pair keeps it deterministic.
    listing = businesses.groupBy("business_id").agg(
        F.min(F.struct("name", "city")).alias("listing")
    )
    joined = listing.join(per_business, "business_id", "left")
    return joined.select(
        "business_id",
        F.col("listing.name").alias("name"),
        F.col("listing.city").alias("city"),
        F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
        F.coalesce("reviewer_count", F.lit(0)).cast("long").alias("reviewer_count"),
        "avg_length",
        iso_utc(utc_timestamp("lo")).alias("first_review"),
        iso_utc(utc_timestamp("hi")).alias("last_review"),
    )


def _business_cities(businesses: DataFrame) -> DataFrame:
    """Distinct (business_id, city) pairs; repeated listing rows collapse."""
    return (
        businesses.where(F.col("business_id").isNotNull())
        .select("business_id", city_key("city").alias("city"))
        .distinct()
    )


def _business_categories(businesses: DataFrame) -> DataFrame:
    """Distinct (business_id, category) pairs over all listing rows of an id."""
    return (
        businesses.where(F.col("business_id").isNotNull())
        .select("business_id", F.explode(category_list("categories")).alias("category"))
        .distinct()
    )


def _reviews_per_business_year(reviews: DataFrame) -> DataFrame:
    return (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id", review_year_column().alias("review_year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def city_review_volume(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per listing city and UTC year (reviews of unknown ids drop out)."""
    per_business_year = _reviews_per_business_year(reviews)
    return (
        per_business_year.join(_business_cities(businesses), "business_id", "inner")
        .groupBy("city", "review_year")
        .agg(F.sum("n").cast("long").alias("review_count"))
    )


def category_review_volume(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews received by the businesses of each category."""
    per_business = (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_business.join(_business_categories(businesses), "business_id", "inner")
        .groupBy("category")
        .agg(F.sum("n").cast("long").alias("review_count"))
    )


def top_businesses_per_city(
    businesses: DataFrame, reviews: DataFrame, k: int = 3, salt_buckets: int = 16
) -> DataFrame:
    """Within each city, the ``k`` businesses with most reviews, ties by id.

    A city may hold a large share of listings, so the ranking is two-step
    (see ``top_k_per_group``).
    """
    per_business = (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    in_city = per_business.join(_business_cities(businesses), "business_id", "inner")
    ranked = top_k_per_group(
        in_city,
        ["city"],
        [F.col("review_count").desc(), F.col("business_id").asc()],
        k,
        salt_col="business_id",
        salt_buckets=salt_buckets,
    )
    return ranked.select(
        "city", F.col("rank").cast("int").alias("rank"), "business_id",
        F.col("review_count").cast("long").alias("review_count"),
    )


def city_year_rollup(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews by city and year, with per-city subtotals and a grand total.

    A review under two city spellings counts in both cities but once in the
    total, so the total is taken over matched reviews, not over the cities.
    """
    per_business_year = _reviews_per_business_year(reviews)
    cities = _business_cities(businesses)
    by_city_year = (
        per_business_year.join(cities, "business_id", "inner")
        .groupBy("city", "review_year")
        .agg(F.sum("n").alias("review_count"))
    )
    by_city = by_city_year.groupBy("city").agg(F.sum("review_count").alias("review_count"))
    listed = cities.select("business_id").distinct()
    total = per_business_year.join(listed, "business_id", "left_semi").agg(
        F.sum("n").alias("review_count")
    )
    return (
        by_city_year.select(
            F.lit("city_year").alias("level"), "city", "review_year", "review_count"
        )
        .unionByName(
            by_city.select(
                F.lit("city").alias("level"), "city",
                F.lit(None).cast("long").alias("review_year"), "review_count",
            )
        )
        .unionByName(
            total.select(
                F.lit("all").alias("level"), F.lit(None).cast("string").alias("city"),
                F.lit(None).cast("long").alias("review_year"),
                F.coalesce("review_count", F.lit(0)).alias("review_count"),
            )
        )
        .withColumn("review_count", F.col("review_count").cast("long"))
    )


def preview_rows(joined: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows of the listing-review join in a stated order, numbered."""
    order = [
        F.col("review_id").asc_nulls_first(),
        F.col("business_id").asc_nulls_first(),
        F.col("name").asc_nulls_first(),
        F.col("review_date").asc_nulls_first(),
    ]
    ranked = top_k(joined, order, n, rank_col="row_number")
    return ranked.select(F.col("row_number").cast("int").alias("row_number"), *JOIN_COLUMNS)
