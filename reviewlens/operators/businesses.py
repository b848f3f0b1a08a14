"""Listing analyses: ratings per city, categories, postal centroids, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import category_list, city_key, normalized_city, null_if_missing
from reviewlens.operators.ranking import top_k


def explode_categories(businesses: DataFrame) -> DataFrame:
    """One row per category element of every listing row."""
    return businesses.select(
        "business_id", F.explode(category_list("categories")).alias("category")
    )


def category_counts(businesses: DataFrame) -> DataFrame:
    """Occurrences of each category over all listing rows."""
    return (
        explode_categories(businesses)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("category_count"))
    )


def top_categories(businesses: DataFrame, k: int | None = 10) -> DataFrame:
    """Categories ranked by occurrences, ties by name."""
    order = [F.col("category_count").desc(), F.col("category").asc()]
    return top_k(category_counts(businesses), order, k)


def avg_stars_by_city(businesses: DataFrame) -> DataFrame:
    """Unweighted mean rating per exact city string (missing markers are null)."""
    return businesses.groupBy(city_key("city").alias("city")).agg(
        F.avg("stars").alias("avg_stars")
    )


def postal_centroids(businesses: DataFrame) -> DataFrame:
    """Planar mean position per postal code over rows with both coordinates."""
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return businesses.groupBy(null_if_missing("postal_code").alias("postal_code")).agg(
        F.avg(F.when(both, F.col("latitude"))).alias("latitude"),
        F.avg(F.when(both, F.col("longitude"))).alias("longitude"),
    )


def split_tokens(df: DataFrame, column: str = "name", id_column: str = "business_id") -> DataFrame:
    """One row per space-separated token of ``column`` with its 0-based position.

    Only U+0020 splits.  Empty tokens before or between spaces stay; trailing
    empty tokens go, so a value of only spaces gives no rows while an empty
    value gives one empty token.
    """
    value = F.col(column)
    only_spaces = value.rlike(r"^ +\z")
    trimmed = F.regexp_replace(value, r" +\z", "")
    tokens = F.when(~only_spaces, F.split(trimmed, " ", -1))
    return df.select(id_column, F.posexplode(tokens).alias("position", "token")).select(
        id_column, F.col("position").cast("int").alias("position"), "token"
    )


def city_name_variants(businesses: DataFrame) -> DataFrame:
    """City normal forms reached by two or more distinct stored spellings."""
    keyed = businesses.select("city", normalized_city("city").alias("normalized_city")).where(
        F.col("normalized_city").isNotNull()
    )
    per_spelling = keyed.groupBy("normalized_city", "city").agg(F.count(F.lit(1)).alias("rows"))
    grouped = per_spelling.groupBy("normalized_city").agg(
        F.array_sort(F.collect_list("city")).alias("variants"),
        F.sum("rows").alias("listing_rows"),
    )
    return grouped.where(F.size("variants") >= 2).select(
        "normalized_city", "variants", F.col("listing_rows").cast("long").alias("listing_rows")
    )
