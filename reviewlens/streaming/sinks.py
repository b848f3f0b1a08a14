"""Sources, triggers and replay-safe sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COLUMN = "batch_id"


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` as they arrive.

    ``file_glob`` restricts the files by name; ``max_files_per_trigger`` bounds
    each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_path(data_dir: str, name: str) -> str:
    """The path to stream a stored table from, be it one file or a folder of part files.

    A stream takes a folder or a pattern, never a single file; a pattern that
    only the table itself matches serves both.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table under ``path``, or None where nothing was written yet.

    Any other failure to read is an error, never an empty answer.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def versioned_batches(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``target/batch_id=N``.

    Only that batch's folder is replaced, so replaying a batch is harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(target)
        )

    return write


def run_until_caught_up(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery | None:
    """Run a streaming query with its checkpoint.

    With ``every=None`` it processes everything available now, in as many
    micro-batches as needed, and returns when done.  With an interval such
    as ``"1 minute"`` it is started with one micro-batch per interval and
    the running query is returned for the caller to await or stop; running
    it again with the same checkpoint resumes where it stopped.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


def latest_snapshot(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The rows of the newest batch written by a complete-mode stream."""
    written = read_written(spark, target)
    if written is None:
        return spark.createDataFrame([], schema)
    newest = written.agg(F.max(BATCH_COLUMN)).first()[0]
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    return written.where(F.col(BATCH_COLUMN) == newest).select(*columns)


SNAPSHOTS = "_snapshots"


def _columns(schema: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in schema.split(",")]


def _newest_snapshot(spark: SparkSession, sink: str) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot under ``sink`` and the last batch it covers."""
    snapshots = read_written(spark, f"{sink}/{SNAPSHOTS}")
    if snapshots is None:
        return None, -1
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snapshots.where(F.col("upto") == upto).drop("upto"), int(upto)


def latest_per_key(spark: SparkSession, target: str, keys: Sequence[str], schema: str) -> DataFrame:
    """For update-mode streams: each key's row from the newest batch that changed it.

    When the sink has been compacted, only the newest snapshot and the
    batches after it are read; partition pruning skips older batches.
    """
    columns = _columns(schema)
    written = read_written(spark, target)
    if written is None:
        return spark.createDataFrame([], schema)
    snapshot, upto = _newest_snapshot(spark, target)
    recent = written.where(F.col(BATCH_COLUMN) > upto).select(*columns, BATCH_COLUMN)
    if snapshot is not None:
        recent = recent.unionByName(snapshot.select(*columns, F.lit(upto).cast("long").alias(BATCH_COLUMN)))
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (
        recent.withColumn("_n", F.row_number().over(newest))
        .where(F.col("_n") == 1)
        .select(*columns)
    )


def summed_per_key(spark: SparkSession, target: str, keys: Sequence[str], schema: str) -> DataFrame:
    """For streams that write what each batch adds: the sum of every other column per key.

    Like ``latest_per_key``, this reads the newest snapshot and later batches only.
    """
    columns = _columns(schema)
    written = read_written(spark, target)
    if written is None:
        return spark.createDataFrame([], schema)
    snapshot, upto = _newest_snapshot(spark, target)
    added = written.where(F.col(BATCH_COLUMN) > upto).select(*columns)
    if snapshot is not None:
        added = added.unionByName(snapshot.select(*columns))
    return added.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in columns if c not in keys)).select(*columns)


def compact(
    spark: SparkSession,
    target: str,
    keys: Sequence[str],
    schema: str,
    current: Callable[[SparkSession, str, Sequence[str], str], DataFrame] = latest_per_key,
) -> int:
    """Write the current value of every key as a snapshot inside the sink.

    ``current`` reads these values, from the sink's last snapshot on.

    Later reads start from the newest snapshot instead of the whole update
    history.  Nothing is deleted; old batch folders stay until a retention
    policy removes them.  Returns the last batch id the snapshot covers.
    """
    written = read_written(spark, target)
    if written is None:
        return -1
    upto = written.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return -1
    current(spark, target, keys, schema).write.parquet(f"{target}/{SNAPSHOTS}/upto={int(upto)}")
    return int(upto)
