"""Pairs of reviewers whose sets of reviewed businesses overlap strongly.

Exact all-pairs similarity by prefix filtering: order businesses from the
rarest to the most reviewed; two sets with Jaccard similarity at least ``t``
must share a business among the first ``|s| - ceil(t * |s|) + 1`` businesses
of each set in that order.  Candidate pairs therefore come only from users
sharing a rare business in their prefixes; the busiest listing, reviewed by
almost everyone, sits at the end of every order and rarely joins a prefix.
A length filter drops pairs whose set sizes alone rule the threshold out,
and every candidate is verified exactly by probing the smaller set into the
larger one.  The answer holds every pair at or above the threshold and no
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _prefix_length(size, threshold: float):
    return size - F.ceil(F.lit(threshold) * size) + 1


def similar_reviewers(reviews: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(user_a, user_b, jaccard) for every pair with similarity >= ``threshold``."""
    sets = (
        reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .select("user_id", "business_id")
        .distinct()
    )
    sizes = sets.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    frequency = sets.groupBy("business_id").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("user_id").orderBy("frequency", "business_id")
    prefixes = (
        sets.join(frequency, "business_id")
        .join(sizes, "user_id")
        .withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= _prefix_length(F.col("size"), threshold))
        .select("user_id", "business_id", "size")
    )
    left = prefixes.select(F.col("user_id").alias("user_a"), "business_id", F.col("size").alias("size_a"))
    right = prefixes.select(F.col("user_id").alias("user_b"), "business_id", F.col("size").alias("size_b"))
    t = F.lit(threshold)
    candidates = (
        left.join(right, "business_id")
        .where(
            (F.col("user_a") < F.col("user_b"))
            & (F.col("size_b") >= F.ceil(t * F.col("size_a")))
            & (F.col("size_a") >= F.ceil(t * F.col("size_b")))
        )
        .select("user_a", "user_b", "size_a", "size_b")
        .distinct()
    )
    # Expand the smaller set of each pair and probe the other user's set.
    a_smaller = F.col("size_a") <= F.col("size_b")
    plan = candidates.select(
        "user_a",
        "user_b",
        "size_a",
        "size_b",
        F.when(a_smaller, F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
        F.when(a_smaller, F.col("user_b")).otherwise(F.col("user_a")).alias("other"),
    )
    shared = plan.join(sets, "user_id").join(
        sets.select(F.col("user_id").alias("other"), "business_id"), ["other", "business_id"], "left_semi"
    )
    overlap = shared.groupBy("user_a", "user_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("common"))
    scored = overlap.select(
        "user_a",
        "user_b",
        (F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))).alias("jaccard"),
    )
    return scored.where(F.col("jaccard") >= t)
