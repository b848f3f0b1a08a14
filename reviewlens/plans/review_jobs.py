"""Jobs over the reviews table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import reviews as ops
from reviewlens.operators import similarity, sketches
from reviewlens.sources.tables import reviews


def decode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded text of every review body."""
    return ops.decode_reviews(reviews(spark, data_dir))


def review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded length of every review in code points."""
    return ops.review_lengths(reviews(spark, data_dir))


def review_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds and UTC timestamp of every review."""
    return ops.review_timestamps(reviews(spark, data_dir))


def review_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC year of every review."""
    return ops.review_years(reviews(spark, data_dir))


def review_iso_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO-8601 UTC time of every review."""
    return ops.review_iso_times(reviews(spark, data_dir))


def distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewing user once."""
    return ops.distinct_reviewers(reviews(spark, data_dir))


def distinct_reviewer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of reviewing users."""
    return ops.distinct_reviewer_count(reviews(spark, data_dir))


def avg_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean decoded review length."""
    return ops.avg_review_length(reviews(spark, data_dir))


def reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per business id."""
    return ops.reviews_per_business(reviews(spark, data_dir))


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per UTC year."""
    return ops.reviews_per_year(reviews(spark, data_dir))


def first_last_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest review time."""
    return ops.first_last_review(reviews(spark, data_dir))


def reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per user id."""
    return ops.reviews_per_user(reviews(spark, data_dir))


def avg_length_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean decoded length per user id."""
    return ops.avg_length_per_user(reviews(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and mean decoded length per user."""
    return ops.user_activity(reviews(spark, data_dir))


def activity_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r between users' review counts and mean lengths."""
    return ops.activity_length_correlation(reviews(spark, data_dir))


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten businesses with the most review rows."""
    return ops.top_businesses(reviews(spark, data_dir), 10)


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty users with the most review rows."""
    return ops.top_reviewers(reviews(spark, data_dir), 20)


def user_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and mean length per user and UTC year."""
    return ops.user_year_activity(reviews(spark, data_dir))


def avg_length_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and mean length per UTC year."""
    return ops.avg_length_per_year(reviews(spark, data_dir))


def distinct_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with exact repeated rows removed."""
    return ops.distinct_review_rows(reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers estimated with HyperLogLog++."""
    return sketches.approx_distinct_reviewers(reviews(spark, data_dir))


def approx_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers per business estimated with HyperLogLog++."""
    return sketches.approx_reviewers_per_business(reviews(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of decoded review length from a percentile sketch."""
    return sketches.approx_review_length_quantiles(reviews(spark, data_dir))


def sample_reviews(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of review rows."""
    return sketches.sample_reviews(reviews(spark, data_dir), fraction, seed)


def similar_reviewers(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Reviewer pairs whose reviewed businesses have Jaccard similarity >= 0.8."""
    return similarity.similar_reviewers(reviews(spark, data_dir), threshold)
