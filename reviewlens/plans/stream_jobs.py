"""Streaming jobs run over a table folder until caught up.

Each job streams its table's Parquet files into a checkpointed query, runs it
until all available input is processed, runs it once more from the same
checkpoint (a restart that must find nothing new), and returns the result
read from the durable sink.  The folders live under the shared folder named
by ``spark.checkpoint.dir`` unless ``work`` names one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import work_dir
from reviewlens.streaming import landing as landing_stream
from reviewlens.streaming import ratings as rating_streams
from reviewlens.streaming import reviews as review_stream
from reviewlens.streaming.sinks import table_path


def _run_twice(run, make_stream, sink: str, checkpoint: str) -> None:
    for _ in range(2):
        run(make_stream(), sink, checkpoint)


def _paths(spark: SparkSession, purpose: str, work: str | None) -> tuple[str, str]:
    base = work or work_dir(spark, purpose)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_reviews_per_year(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running review rows per UTC year."""
    sink, checkpoint = _paths(spark, "stream-reviews-per-year", work)
    _run_twice(review_stream.run_reviews_per_year, lambda: review_stream.review_stream(spark, table_path(data_dir, "reviews")), sink, checkpoint)
    return review_stream.read_reviews_per_year(spark, sink)


def stream_business_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running review rows per business."""
    sink, checkpoint = _paths(spark, "stream-business-counts", work)
    _run_twice(review_stream.run_business_counts, lambda: review_stream.review_stream(spark, table_path(data_dir, "reviews")), sink, checkpoint)
    return review_stream.read_business_counts(spark, sink)


def stream_daily_review_windows(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Reviews per UTC day, late rows included."""
    sink, checkpoint = _paths(spark, "stream-daily-windows", work)
    _run_twice(review_stream.run_daily_windows, lambda: review_stream.review_stream(spark, table_path(data_dir, "reviews")), sink, checkpoint)
    return review_stream.read_daily_windows(spark, sink)


def stream_windows_with_watermark(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Reviews per UTC day finalised behind a three-day watermark."""
    sink, checkpoint = _paths(spark, "stream-watermark-windows", work)
    _run_twice(review_stream.run_windows_with_watermark, lambda: review_stream.review_stream(spark, table_path(data_dir, "reviews")), sink, checkpoint)
    return review_stream.read_finalized_windows(spark, sink)


def stream_distinct_reviewers(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Exact running count of distinct reviewers."""
    sink, checkpoint = _paths(spark, "stream-distinct-reviewers", work)
    _run_twice(review_stream.run_distinct_reviewers, lambda: review_stream.review_stream(spark, table_path(data_dir, "reviews")), sink, checkpoint)
    return review_stream.read_distinct_reviewers(spark, sink)


def stream_first_last_review(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running earliest and latest review time."""
    sink, checkpoint = _paths(spark, "stream-first-last", work)
    _run_twice(review_stream.run_first_last, lambda: review_stream.review_stream(spark, table_path(data_dir, "reviews")), sink, checkpoint)
    return review_stream.read_first_last(spark, sink)


def stream_out_degrees(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running out-degree per user."""
    sink, checkpoint = _paths(spark, "stream-out-degrees", work)
    _run_twice(review_stream.run_out_degrees, lambda: review_stream.edge_stream(spark, table_path(data_dir, "friendships")), sink, checkpoint)
    return review_stream.read_out_degrees(spark, sink)


def incremental_review_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Distinct review rows ingested continuously into a review table."""
    sink, checkpoint = _paths(spark, "review-ingest", work)
    _run_twice(review_stream.run_incremental_ingest, lambda: review_stream.review_stream(spark, table_path(data_dir, "reviews")), sink, checkpoint)
    return review_stream.read_ingested(spark, sink)


def stream_landing_load(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Landing lines loaded as they arrive; loaded and rejected counts per data set."""
    sink, checkpoint = _paths(spark, "landing-stream", work)
    _run_twice(landing_stream.run_landing_load, lambda: landing_stream.line_stream(spark, table_path(data_dir, "raw_lines")), sink, checkpoint)
    return landing_stream.read_landing_counts(spark, sink)


def stream_listing_ratings(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Mean rating of every business from reviews and ratings that arrive apart."""
    sink, checkpoint = _paths(spark, "stream-listing-ratings", work)
    for _ in range(2):
        reviews = review_stream.review_stream(spark, table_path(data_dir, "reviews"))
        ratings = rating_streams.rating_stream(spark, table_path(data_dir, "review_ratings"))
        rating_streams.run_listing_ratings(reviews, ratings, sink, checkpoint)
    return rating_streams.read_listing_ratings(spark, sink)
