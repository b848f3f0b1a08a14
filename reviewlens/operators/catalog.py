"""Table-level reports and SQL over named views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The documented join, written against the two registered view names.
BUSINESS_REVIEW_JOIN_SQL = """
SELECT b.business_id, b.name, r.review_id, r.review_date
FROM businesses b
JOIN reviewers r ON b.business_id = r.business_id
"""

# Users ranked by review rows, as the documented SQL does.
TOP_REVIEWERS_SQL = """
SELECT user_id, count(*) AS reviewed
FROM reviewers
GROUP BY user_id
ORDER BY reviewed DESC, user_id ASC NULLS LAST
"""


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and its number of rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def schema_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: position, name, type, nullability, non-null count.

    Each table is scanned once: one aggregate counts every column, and the
    schema facts are attached as literals before the row is unpivoted.
    """
    parts = []
    for name, df in tables.items():
        entries = [
            F.struct(
                F.lit(name).alias("dataset_name"),
                F.lit(pos).cast("int").alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.nullable).alias("nullable"),
                F.count(F.col(field.name)).alias("non_null_count"),
            )
            for pos, field in enumerate(df.schema.fields)
        ]
        parts.append(df.agg(F.array(*entries).alias("cols")).select(F.inline("cols")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def register_views(
    spark: SparkSession, businesses: DataFrame, reviews: DataFrame
) -> None:
    """Register the listings as ``businesses`` and the reviews as ``reviewers``."""
    businesses.createOrReplaceTempView("businesses")
    reviews.createOrReplaceTempView("reviewers")


def sql_over_views(
    spark: SparkSession,
    businesses: DataFrame,
    reviews: DataFrame,
    query: str = BUSINESS_REVIEW_JOIN_SQL,
) -> DataFrame:
    """Register both views, then run ``query`` (any Spark SQL over them)."""
    register_views(spark, businesses, reviews)
    return spark.sql(query)


def saved_result_view(
    spark: SparkSession, result: DataFrame, name: str = "temporary_table"
) -> DataFrame:
    """Save ``result`` as a temporary view and read it back by name.

    The view is lazy: nothing is cached unless the caller asks for it.
    """
    result.createOrReplaceTempView(name)
    return spark.table(name)
