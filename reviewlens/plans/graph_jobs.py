"""Jobs over the friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import graph as ops
from reviewlens.operators import graph_algorithms as algorithms
from reviewlens.operators import recommendations, sketches, word_of_mouth
from reviewlens.sources.tables import friendships, reviews


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every source user."""
    return ops.out_degrees(friendships(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree of every destination user."""
    return ops.in_degrees(friendships(spark, data_dir))


def degree_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean out- and in-degree."""
    return ops.degree_means(friendships(spark, data_dir))


def degree_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median out- and in-degree."""
    return ops.degree_medians(friendships(spark, data_dir))


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median degree per direction as four rows."""
    return ops.degree_summary(friendships(spark, data_dir))


def top_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten users with the highest out-degree."""
    return ops.top_out_degree(friendships(spark, data_dir), 10)


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten users with the highest in-degree."""
    return ops.top_in_degree(friendships(spark, data_dir), 10)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per degree value and direction."""
    return ops.degree_distribution(friendships(spark, data_dir))


def mutual_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who list each other."""
    return ops.mutual_friendships(friendships(spark, data_dir))


def reviewer_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's review rows with their out- and in-degree."""
    return ops.reviewer_degrees(reviews(spark, data_dir), friendships(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least user id of every user's undirected component."""
    return algorithms.connected_components(friendships(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every user over the directed friendship graph (d = 0.85)."""
    return algorithms.pagerank(friendships(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles each user belongs to in the undirected simple graph."""
    return algorithms.triangle_counts(friendships(spark, data_dir))


def k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core number of every user with an edge."""
    return algorithms.k_core(friendships(spark, data_dir))


def hops_from_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hops from the user with most outgoing edges to every reachable user."""
    return algorithms.hops_from_user(friendships(spark, data_dir))


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities found by label propagation."""
    return algorithms.label_propagation(friendships(spark, data_dir))


def friend_co_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses reviewed by both users of each friendship."""
    return algorithms.friend_co_reviews(friendships(spark, data_dir), reviews(spark, data_dir))


def last_friend_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest earlier review of the same business by a friend of each author."""
    return word_of_mouth.last_friend_review(reviews(spark, data_dir), friendships(spark, data_dir))


def approx_degree_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median out- and in-degree from a percentile sketch."""
    return sketches.approx_degree_medians(friendships(spark, data_dir))


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best friend suggestions per user by shared friends."""
    return recommendations.friend_recommendations(friendships(spark, data_dir), 5)
