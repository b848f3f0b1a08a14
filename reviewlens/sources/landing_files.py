"""Read a landing folder of delimited files as one row per physical line.

The landing jobs work on rows of (``file_name``, ``line_no``, ``line``).  This
reader produces them from the files themselves: ``file_name`` is the path
below the landing folder (``reviews/chunk-00000-2.tsv``), ``line_no`` counts
from 1 within each file, and ``line`` is the text without its ``\\n``
terminator (a ``\\r`` before it stays).  A UTF-8 byte-order mark at the start
of a file is dropped by Hadoop's line reader; the header checks accept a
header with or without one, so the answers are the same.

Large files are split across tasks like any text input.  Line numbers are
exact anyway: the rows of each input split are counted, the counts are
turned into per-file offsets over the (few) splits of a file, and each line
adds its position within its split.  No file is ever read by a single task
or gathered in one place.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _folder_path(folder: str) -> str:
    parsed = urlparse(folder)
    path = parsed.path if parsed.scheme else folder
    return path.rstrip("/")


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All files below ``folder`` as (file_name, line_no, line) rows."""
    text = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
    )
    root = _folder_path(folder)
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), _SCHEME, ""))
    lines = text.select(
        F.col("value").alias("line"),
        F.substring(path, len(root) + 2, 1 << 30).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    splits = lines.groupBy("file_name", "block").agg(
        F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row")
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    numbered = lines.join(offsets, ["file_name", "block"])
    return numbered.select(
        "file_name",
        (F.col("before") + F.col("row_id") - F.col("first_row") + 1).cast("long").alias("line_no"),
        "line",
    )
