"""Ratings and reviews that arrive as two streams, brought together as they come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.sources.tables import REVIEW_RATING_SCHEMA
from reviewlens.streaming.sinks import compact, run_until_caught_up, summed_per_key, table_stream, versioned_batches

_SUMS = "business_id string, rating_count long, star_sum long"


def rating_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ratings in the Parquet files of ``folder`` as they arrive."""
    return table_stream(spark, folder, REVIEW_RATING_SCHEMA, file_glob, max_files_per_trigger)


def _whole(stream: DataFrame, **columns: str | int) -> DataFrame:
    """Rows without a null in these columns.

    The columns are declared free of nulls, too, by naming a value for nulls.
    Otherwise Spark would take them for nullable in a batch where the stream has
    no rows, and refuse the state of earlier batches.
    """
    return stream.dropna(subset=list(columns)).select(*(F.coalesce(c, F.lit(value)).alias(c) for c, value in columns.items()))


def run_listing_ratings(reviews: DataFrame, ratings: DataFrame, sink: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Add up the ratings of every business from a stream of reviews and one of ratings.

    Either side of a pair may come first, however late the other is, so the
    stream keeps the ids of all reviews and ratings as its state; they are keyed
    by review, which keeps a busy business out of a single task.  Repeated rows
    are dropped.  Each micro-batch writes what it adds to a business's count and
    sum under its own id, so a batch that runs again replaces itself.
    """
    known = _whole(reviews, review_id="", business_id="").dropDuplicates()
    given = _whole(ratings, review_id="", stars=0).dropDuplicates()
    write = versioned_batches(sink)

    def add(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("business_id").agg(F.count(F.lit(1)).alias("rating_count"), F.sum("stars").alias("star_sum")), batch_id)

    return run_until_caught_up(known.join(given, "review_id").writeStream.outputMode("append").foreachBatch(add), checkpoint, every)


def read_listing_ratings(spark: SparkSession, sink: str) -> DataFrame:
    """``business_id``, ``rating_count`` and ``avg_stars`` of every business rated so far."""
    sums = summed_per_key(spark, sink, ["business_id"], _SUMS)
    return sums.select("business_id", "rating_count", (F.col("star_sum") / F.col("rating_count")).alias("avg_stars"))


def compact_listing_ratings(spark: SparkSession, sink: str) -> int:
    """Write the sums so far as a snapshot, from which later reads start; returns the last batch it covers."""
    return compact(spark, sink, ["business_id"], _SUMS, current=summed_per_key)
