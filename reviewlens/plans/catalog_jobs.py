"""Table reports, SQL over views and file round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import catalog, joins
from reviewlens.session import work_dir
from reviewlens.sources import files
from reviewlens.sources.tables import BUSINESS_SCHEMA, REVIEW_SCHEMA, businesses, friendships, reviews


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "businesses": businesses(spark, data_dir),
        "reviews": reviews(spark, data_dir),
        "friendships": friendships(spark, data_dir),
    }


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each stored table."""
    return catalog.row_counts(_tables(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column facts and non-null counts of each stored table."""
    return catalog.schema_report(_tables(spark, data_dir))


def sql_over_views(spark: SparkSession, data_dir: str, query: str = catalog.BUSINESS_REVIEW_JOIN_SQL) -> DataFrame:
    """Run SQL over the views ``businesses`` and ``reviewers`` (the join by default)."""
    return catalog.sql_over_views(spark, businesses(spark, data_dir), reviews(spark, data_dir), query)


def saved_result_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing-review join saved as ``temporary_table`` and read back."""
    joined = joins.business_reviews(businesses(spark, data_dir), reviews(spark, data_dir))
    return catalog.saved_result_view(spark, joined, "temporary_table")


def write_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the listings as CSV part files with headers, replacing the folder, and read them back.

    Without ``output_dir`` the folder is a fresh one under the shared folder.
    """
    path = output_dir or work_dir(spark, "listings-csv")
    files.write_csv(businesses(spark, data_dir), path, mode="overwrite")
    return files.read_csv(spark, path, BUSINESS_SCHEMA)


def write_delimited(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sep: str = "\t",
    quote: str | None = '"',
) -> DataFrame:
    """Write the reviews with a chosen separator, quoting every field, replacing the folder, and read them back."""
    path = output_dir or work_dir(spark, "reviews-delimited")
    marker = files.new_null_marker()
    files.write_delimited(reviews(spark, data_dir), path, sep=sep, quote=quote, mode="overwrite", null_value=marker)
    return files.read_delimited(spark, path, REVIEW_SCHEMA, sep=sep, quote=quote, null_value=marker)
