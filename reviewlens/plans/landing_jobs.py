"""Jobs over a landing batch (one row per physical line of its files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import landing as ops
from reviewlens.session import work_dir
from reviewlens.sources.landing_files import read_landing_folder
from reviewlens.sources.tables import raw_lines


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines as text, headers and blank lines dropped."""
    return ops.scan_lines(raw_lines(spark, data_dir))


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing columns from the tab-separated listing files."""
    return ops.scan_tsv(raw_lines(spark, data_dir))


def scan_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges from the comma-separated friendship files."""
    return ops.scan_edge_list(raw_lines(spark, data_dir))


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review files with the declared review schema."""
    return ops.scan_csv_typed(raw_lines(spark, data_dir))


def scan_csv_untyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing files with header names and text columns."""
    return ops.scan_csv_untyped(raw_lines(spark, data_dir), "businesses")


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing fields by position, numbers converted."""
    return ops.project_fields(raw_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected data lines with their reasons."""
    return ops.quarantine_bad_lines(raw_lines(spark, data_dir))


def validate_landing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file header check and line counts."""
    return ops.validate_landing_batch(raw_lines(spark, data_dir))


def typed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns with the count of values that load."""
    return ops.typed_load_report(spark, raw_lines(spark, data_dir))


def load_landing_batch(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the batch into typed tables and a quarantine; return the counts."""
    target = output_dir or work_dir(spark, "landing-load")
    return ops.load_landing_batch(spark, raw_lines(spark, data_dir), target)


def load_landing_folder(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load a folder of landing files (not a table folder) into typed tables and a quarantine."""
    target = output_dir or work_dir(spark, "landing-folder-load")
    return ops.load_landing_batch(spark, read_landing_folder(spark, data_dir), target)
