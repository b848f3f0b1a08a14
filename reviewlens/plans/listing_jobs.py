"""Jobs over the listings table, alone or joined with reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import businesses as ops
from reviewlens.operators import competition, joins
from reviewlens.sources.tables import businesses, reviews


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed category of every listing row."""
    return ops.explode_categories(businesses(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each category."""
    return ops.category_counts(businesses(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent categories."""
    return ops.top_categories(businesses(spark, data_dir), 10)


def avg_stars_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per exact city string."""
    return ops.avg_stars_by_city(businesses(spark, data_dir))


def postal_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position per postal code."""
    return ops.postal_centroids(businesses(spark, data_dir))


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated tokens of every listing name."""
    return ops.split_tokens(businesses(spark, data_dir), "name", "business_id")


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings that differ only by case, spaces or zero-width characters."""
    return ops.city_name_variants(businesses(spark, data_dir))


def business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings joined with their reviews."""
    return joins.business_reviews(businesses(spark, data_dir), reviews(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of missing or unknown businesses."""
    return joins.orphan_reviews(businesses(spark, data_dir), reviews(spark, data_dir))


def businesses_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed businesses that no review mentions."""
    return joins.businesses_without_reviews(businesses(spark, data_dir), reviews(spark, data_dir))


def review_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose stored review count differs from the reviews present."""
    return joins.review_count_mismatch(businesses(spark, data_dir), reviews(spark, data_dir))


def business_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed business: review count, reviewers, mean length, first and last review."""
    return joins.business_review_stats(businesses(spark, data_dir), reviews(spark, data_dir))


def city_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per listing city and UTC year."""
    return joins.city_review_volume(businesses(spark, data_dir), reviews(spark, data_dir))


def category_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews received by businesses of each category."""
    return joins.category_review_volume(businesses(spark, data_dir), reviews(spark, data_dir))


def top_businesses_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three businesses by reviews within each city."""
    return joins.top_businesses_per_city(businesses(spark, data_dir), reviews(spark, data_dir), 3)


def city_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews by city and year with city subtotals and a grand total."""
    return joins.city_year_rollup(businesses(spark, data_dir), reviews(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty rows of the listing-review join in a stated order."""
    joined = joins.business_reviews(businesses(spark, data_dir), reviews(spark, data_dir))
    return joins.preview_rows(joined, 20)


def local_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitors of every listing within a kilometre, and the nearest."""
    return competition.local_competition(businesses(spark, data_dir))
