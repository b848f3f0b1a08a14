"""Degree statistics of the directed friendship graph.

Every row is one directed edge: repeated edges and self-loops count, edges
are never mirrored, and a null end counts for no one.  Each direction's
statistics cover only users with at least one edge in that direction.
Degrees are computed with a partial (map-side) count, so the user who is the
source of a tenth of all edges costs one row per partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ranking import top_k

DIRECTIONS = (("out", "src_user_id"), ("in", "dst_user_id"))


def _degrees(edges: DataFrame, column: str) -> DataFrame:
    return (
        edges.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("user_id"))
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edges leaving each non-null source user."""
    return _degrees(edges, "src_user_id")


def in_degrees(edges: DataFrame) -> DataFrame:
    """Edges entering each non-null destination user."""
    return _degrees(edges, "dst_user_id")


def _both_directions(edges: DataFrame) -> DataFrame:
    """(direction, user_id, degree) for both directions in one shuffle.

    Each edge is emitted once per non-null end, tagged with its direction,
    and counted per (direction, user).
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("src_user_id").alias("user_id")),
                F.struct(F.lit("in").alias("direction"), F.col("dst_user_id").alias("user_id")),
            )
        ).alias("end")
    ).select("end.direction", "end.user_id")
    return (
        ends.where(F.col("user_id").isNotNull())
        .groupBy("direction", "user_id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def degree_means(edges: DataFrame) -> DataFrame:
    """Mean out- and in-degree over users with an edge in that direction."""
    return _both_directions(edges).groupBy("direction").agg(
        F.avg("degree").alias("mean_degree")
    )


def degree_medians(edges: DataFrame) -> DataFrame:
    """Exact median out- and in-degree (mean of the middle two for even counts).

    Spark's exact ``median`` keeps a map of value to frequency, so its state
    grows with the number of distinct degree values, not with users.
    """
    return _both_directions(edges).groupBy("direction").agg(
        F.median("degree").cast("double").alias("median_degree")
    )


def degree_summary(edges: DataFrame) -> DataFrame:
    """mean_src, mean_dst, median_src and median_dst as (operation, value) rows."""
    stats = _both_directions(edges).groupBy("direction").agg(
        F.avg("degree").cast("double").alias("mean"),
        F.median("degree").cast("double").alias("median"),
    )
    suffix = F.when(F.col("direction") == "out", F.lit("src")).otherwise(F.lit("dst"))
    return stats.select(
        F.explode(
            F.array(
                F.struct(F.concat(F.lit("mean_"), suffix).alias("operation"), F.col("mean").alias("value")),
                F.struct(F.concat(F.lit("median_"), suffix).alias("operation"), F.col("median").alias("value")),
            )
        ).alias("row")
    ).select("row.operation", "row.value")


def top_out_degree(edges: DataFrame, k: int | None = 10) -> DataFrame:
    """Users ranked by out-degree, ties by user id."""
    return top_k(out_degrees(edges), [F.col("degree").desc(), F.col("user_id").asc()], k)


def top_in_degree(edges: DataFrame, k: int | None = 10) -> DataFrame:
    """Users ranked by in-degree, ties by user id."""
    return top_k(in_degrees(edges), [F.col("degree").desc(), F.col("user_id").asc()], k)


def degree_distribution(edges: DataFrame) -> DataFrame:
    """How many users have each out-degree and each in-degree."""
    return (
        _both_directions(edges)
        .groupBy("direction", "degree")
        .agg(F.count(F.lit(1)).alias("user_count"))
    )


def simple_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) pairs with two non-null, different ends."""
    return (
        edges.select("src_user_id", "dst_user_id")
        .where(
            F.col("src_user_id").isNotNull()
            & F.col("dst_user_id").isNotNull()
            & (F.col("src_user_id") != F.col("dst_user_id"))
        )
        .distinct()
    )


def undirected_edges(edges: DataFrame) -> DataFrame:
    """The undirected simple graph as (a, b) with a < b by code point."""
    return (
        simple_edges(edges)
        .select(
            F.least("src_user_id", "dst_user_id").alias("a"),
            F.greatest("src_user_id", "dst_user_id").alias("b"),
        )
        .distinct()
    )


def mutual_friendships(edges: DataFrame) -> DataFrame:
    """Unordered pairs of users who list each other, smaller id first.

    Solved by aggregation rather than a self-join: each directed edge is
    keyed by its unordered pair and flagged with its direction; a pair is
    mutual when both flags occur.
    """
    keyed = simple_edges(edges).select(
        F.least("src_user_id", "dst_user_id").alias("user_a"),
        F.greatest("src_user_id", "dst_user_id").alias("user_b"),
        (F.col("src_user_id") < F.col("dst_user_id")).alias("forward"),
    )
    return (
        keyed.groupBy("user_a", "user_b")
        .agg(F.min("forward").alias("lo"), F.max("forward").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("user_a", "user_b")
    )


def reviewer_degrees(reviews: DataFrame, edges: DataFrame) -> DataFrame:
    """Each reviewer's review rows with their out- and in-degree (0 if none)."""
    counts = (
        reviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    degrees = (
        _both_directions(edges)
        .groupBy("user_id")
        .agg(
            F.sum(F.when(F.col("direction") == "out", F.col("degree"))).alias("out_degree"),
            F.sum(F.when(F.col("direction") == "in", F.col("degree"))).alias("in_degree"),
        )
    )
    return counts.join(degrees, "user_id", "left").select(
        "user_id",
        F.col("review_count").cast("long"),
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
    )
