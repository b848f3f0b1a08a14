"""Load landing files into typed tables and a quarantine as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from reviewlens.operators.landing import LAYOUTS, classify_lines, landing_counts, typed_businesses, typed_edges, typed_reviews
from reviewlens.sources.tables import RAW_LINE_SCHEMA
from reviewlens.streaming.sinks import BATCH_COLUMN, read_written, run_until_caught_up, table_stream


def line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landing lines (file_name, line_no, line) from Parquet files."""
    return table_stream(spark, folder, RAW_LINE_SCHEMA, file_glob, max_files_per_trigger)


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def load_batches(spark: SparkSession, output_dir: str):
    """A ``foreachBatch`` function that classifies, stages and loads one batch.

    Every output is written under ``batch_id=N`` and replaced as a whole when
    the batch is replayed, so no line is loaded twice.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        staged_path = f"{output_dir}/_staging"
        classified = classify_lines(batch).where(F.col("dataset_name").isin(*LAYOUTS)).select(
            "dataset_name", "file_name", "line_no", "line", "is_data", "fields", "reason"
        )
        _overwrite_batch(classified, staged_path, batch_id)
        # Only this batch's folder, so the work does not grow with the batches before it.
        staged = spark.read.parquet(f"{staged_path}/{BATCH_COLUMN}={batch_id}")
        loaded = staged.where(F.col("is_data") & F.col("reason").isNull())
        for dataset, table, columns in (
            ("businesses", "businesses", typed_businesses()),
            ("reviews", "reviews", typed_reviews()),
            ("friendship_graph", "friendships", typed_edges()),
        ):
            _overwrite_batch(
                loaded.where(F.col("dataset_name") == dataset).select(*columns),
                f"{output_dir}/{table}",
                batch_id,
            )
        _overwrite_batch(
            staged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
            f"{output_dir}/quarantine",
            batch_id,
        )

    return load


def run_landing_load(stream: DataFrame, output_dir: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Load every landing file available now and stop, or keep loading ``every`` interval."""
    writer = stream.writeStream.foreachBatch(load_batches(stream.sparkSession, output_dir))
    return run_until_caught_up(writer, checkpoint, every)


def read_landing_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Loaded and rejected lines per data set over all loaded batches."""
    staged = read_written(spark, f"{output_dir}/_staging")
    if staged is None:
        return spark.createDataFrame([], "dataset_name string, loaded_rows long, rejected_rows long")
    return landing_counts(staged)
