"""Streaming review counts, windows and the deduplicating review ingest.

Each ``run_*`` function builds a streaming query with its sink and runs it:
until the available input is consumed, or with ``every="1 minute"`` (any
processing-time interval) until stopped.  ``read_*`` returns the current
result from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from reviewlens.functions import epoch_seconds, iso_utc, utc_timestamp, utc_year
from reviewlens.sources.tables import FRIENDSHIP_SCHEMA, REVIEW_SCHEMA
from reviewlens.streaming.sinks import (
    latest_per_key,
    latest_snapshot,
    read_written,
    run_until_caught_up,
    table_stream,
    versioned_batches,
)

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]


def review_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, folder, REVIEW_SCHEMA, file_glob, max_files_per_trigger)


def edge_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, folder, FRIENDSHIP_SCHEMA, file_glob, max_files_per_trigger)


def _update_counts(stream: DataFrame, sink: str, checkpoint: str, every: str | None) -> StreamingQuery | None:
    writer = stream.writeStream.outputMode("update").foreachBatch(versioned_batches(sink))
    return run_until_caught_up(writer, checkpoint, every)


def _complete(stream: DataFrame, sink: str, checkpoint: str, every: str | None) -> StreamingQuery | None:
    writer = stream.writeStream.outputMode("complete").foreachBatch(versioned_batches(sink))
    return run_until_caught_up(writer, checkpoint, every)


# Running counts ------------------------------------------------------------------

def run_reviews_per_year(stream: DataFrame, sink: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Running review rows per UTC year (null year for rows without a time)."""
    counts = stream.groupBy(
        utc_year(utc_timestamp(epoch_seconds("review_date"))).alias("review_year")
    ).agg(F.count(F.lit(1)).alias("review_count"))
    return _update_counts(counts, sink, checkpoint, every)


def read_reviews_per_year(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, sink, ["review_year"], "review_year long, review_count long")


def run_business_counts(stream: DataFrame, sink: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Running review rows per business id (null is one group)."""
    counts = stream.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_count"))
    return _update_counts(counts, sink, checkpoint, every)


def read_business_counts(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, sink, ["business_id"], "business_id string, review_count long")


def run_out_degrees(stream: DataFrame, sink: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Running out-degree per non-null source user."""
    counts = (
        stream.where(F.col("src_user_id").isNotNull())
        .groupBy(F.col("src_user_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    return _update_counts(counts, sink, checkpoint, every)


def read_out_degrees(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, sink, ["user_id"], "user_id string, degree long")


def run_distinct_reviewers(stream: DataFrame, sink: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Exact running count of distinct non-null reviewers.

    The deduplication state holds each user id once; the count over it is a
    one-row aggregate.
    """
    users = stream.where(F.col("user_id").isNotNull()).select("user_id").dropDuplicates(["user_id"])
    return _complete(users.agg(F.count(F.lit(1)).alias("user_count")), sink, checkpoint, every)


def read_distinct_reviewers(spark: SparkSession, sink: str) -> DataFrame:
    return latest_snapshot(spark, sink, "user_count long")


def run_first_last(stream: DataFrame, sink: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Running earliest and latest review time (whole epoch seconds)."""
    seconds = epoch_seconds("review_date")
    extremes = stream.agg(F.min(seconds).alias("lo"), F.max(seconds).alias("hi"))
    return _complete(extremes, sink, checkpoint, every)


def read_first_last(spark: SparkSession, sink: str) -> DataFrame:
    latest = latest_snapshot(spark, sink, "lo long, hi long")
    return latest.select(
        iso_utc(utc_timestamp("lo")).alias("first_review"),
        iso_utc(utc_timestamp("hi")).alias("last_review"),
    )


# Event-time windows --------------------------------------------------------------

def _event_time(stream: DataFrame) -> DataFrame:
    """Add ``event_time``, the review instant as a timestamp (null if invalid).

    Windows over an instant are aligned to UTC midnight, so day windows are
    UTC calendar days whatever the session zone.
    """
    return stream.withColumn("event_time", F.timestamp_seconds(epoch_seconds("review_date")))


def _window_bounds(window_col: str = "window") -> list:
    return [
        utc_timestamp(F.unix_seconds(F.col(f"{window_col}.start"))).alias("window_start"),
        utc_timestamp(F.unix_seconds(F.col(f"{window_col}.end"))).alias("window_end"),
    ]


def run_daily_windows(stream: DataFrame, sink: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Reviews per UTC day, updated for late rows however late they come."""
    counts = (
        _event_time(stream)
        .where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("review_count"))
        .select(*_window_bounds(), "review_count")
    )
    return _update_counts(counts, sink, checkpoint, every)


def read_daily_windows(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(
        spark, sink, ["window_start"], "window_start timestamp_ntz, window_end timestamp_ntz, review_count long"
    )


def run_windows_with_watermark(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "3 days", every: str | None = None) -> StreamingQuery | None:
    """Reviews per UTC day, each day emitted once the watermark passes its end.

    Rows older than the watermark (the latest event time seen minus
    ``lateness``) are dropped, which bounds the aggregation state.
    """
    counts = (
        _event_time(stream)
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("review_count"))
        .select(*_window_bounds(), "review_count")
    )
    writer = counts.writeStream.outputMode("append").foreachBatch(versioned_batches(sink))
    return run_until_caught_up(writer, checkpoint, every)


def read_finalized_windows(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(
        spark, sink, ["window_start"], "window_start timestamp_ntz, window_end timestamp_ntz, review_count long"
    )


# Deduplicating ingest ------------------------------------------------------------

def row_key(columns=REVIEW_COLUMNS):
    """SHA-256 of an unambiguous encoding of all columns, nulls included.

    Each value is written as ``N`` for null or ``V<length>:<text>``, so
    different rows always encode differently; equal rows hash equally.
    """
    parts = [
        F.when(F.col(c).isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("V"), F.length(c).cast("string"), F.lit(":"), F.col(c))
        )
        for c in columns
    ]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def run_incremental_ingest(stream: DataFrame, target: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Append review rows not seen before to ``target`` until caught up.

    Deduplication state holds one 32-byte key per distinct row (never the
    row itself), so each micro-batch costs work in proportion to the batch,
    not to the table already stored.  Each batch is written under its batch
    id; a batch replayed after a failure replaces its own output.
    """
    fresh = stream.select(*REVIEW_COLUMNS).withColumn("row_key", row_key()).dropDuplicates(["row_key"])
    writer = fresh.drop("row_key").writeStream.outputMode("append").foreachBatch(versioned_batches(target))
    return run_until_caught_up(writer, checkpoint, every)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    stored = read_written(spark, target)
    return stored.select(*REVIEW_COLUMNS) if stored else spark.createDataFrame([], REVIEW_SCHEMA)
