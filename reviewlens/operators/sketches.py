"""Estimates with bounded memory, and reproducible sampling.

Sketch aggregates merge per partition before the shuffle, so a business with
a tenth of all reviews contributes one small sketch per partition instead of
its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import decoded_text, text_length
from reviewlens.operators.graph import _both_directions

# HyperLogLog++ relative standard deviation used for distinct-user estimates.
DISTINCT_RSD = 0.02
# Percentile sketch accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
LENGTH_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null user ids (fixed-size state)."""
    return reviews.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("user_count_estimate")
    )


def approx_reviewers_per_business(reviews: DataFrame, log2_size: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per non-null business id.

    These sketches list the few users of a small group as they are and only
    grow to ``2 ** log2_size`` counters for large groups, so most businesses
    send a few bytes through the shuffle.
    """
    return (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.hll_sketch_agg("user_id", log2_size).alias("sketch"))
        .select("business_id", F.hll_sketch_estimate("sketch").cast("double").alias("reviewer_estimate"))
    )


def approx_degree_medians(edges: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median out- and in-degree with rank error below 1/accuracy."""
    return _both_directions(edges).groupBy("direction").agg(
        F.percentile_approx("degree", 0.5, accuracy).cast("double").alias("median_degree")
    )


def approx_review_length_quantiles(
    reviews: DataFrame,
    quantiles: Sequence[float] = LENGTH_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of decoded review length (undecodable rows left out)."""
    qs = [float(q) for q in quantiles]
    lengths = reviews.select(text_length(decoded_text("review_text")).alias("n"))
    estimates = lengths.agg(
        F.percentile_approx("n", F.array(*[F.lit(q) for q in qs]), accuracy).alias("est")
    )
    return estimates.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q).cast("double") for q in qs]).alias("quantile"),
                F.col("est").cast("array<bigint>").alias("length_estimate"),
            )
        )
    )


def sample_reviews(reviews: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    Rows come back unchanged, each at most as often as stored.  A row is
    chosen by a hash of the seed, its file's name and its place in the file,
    so the same seed and files give the same rows however the files are split
    into tasks.  ``reviews`` must be read from Parquet files.
    """
    steps = 1 << 40
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return reviews.where(F.pmod(place, F.lit(steps)) < F.lit(round(fraction * steps)))
