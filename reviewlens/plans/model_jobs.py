"""Model jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import models, text_ratings
from reviewlens.session import work_dir
from reviewlens.sources.tables import businesses, review_ratings, reviews


def star_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted mean stars of held-out listings."""
    return models.star_rating_model(businesses(spark, data_dir), reviews(spark, data_dir))


def business_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty geographic clusters of listings with centre and size."""
    return models.business_location_clusters(businesses(spark, data_dir), 20)


def review_text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mixture of every decodable review."""
    return models.review_text_topics(reviews(spark, data_dir))


def text_rating_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stars of held-out reviews as read from their words.

    Writes ``estimated_stars``: the same for every review without a rating.
    """
    path = output_dir or work_dir(spark, "text-ratings")
    held_out, unrated = text_ratings.text_rating_model(reviews(spark, data_dir), review_ratings(spark, data_dir))
    unrated.write.mode("overwrite").parquet(f"{path}/estimated_stars")
    return held_out
