"""Jobs over reviews and the ratings given with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import mart, ratings
from reviewlens.session import work_dir
from reviewlens.sources.tables import businesses, review_ratings, reviews


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers of each first year who still write in later years."""
    return ratings.reviewer_retention(reviews(spark, data_dir))


def rating_drift_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each city's mean listing rating from year to year."""
    return ratings.rating_drift_by_city(businesses(spark, data_dir), reviews(spark, data_dir), review_ratings(spark, data_dir))


def review_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a business suddenly got far more reviews than usual."""
    return ratings.review_surges(reviews(spark, data_dir), review_ratings(spark, data_dir))


def build_review_mart(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decoded, dated and rated reviews of listed businesses, stored by year.

    Reviews of unknown businesses or without a valid time go to a table of
    rejected rows; a repeated build replaces both.
    """
    path = output_dir or work_dir(spark, "review-mart")
    mart.build_review_mart(businesses(spark, data_dir), reviews(spark, data_dir), review_ratings(spark, data_dir), path)
    columns = ["review_id", "user_id", "business_id", "text", "review_time", "review_year", "stars"]
    return mart.read_review_mart(spark, path).select(columns)
