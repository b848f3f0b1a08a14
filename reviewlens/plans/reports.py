"""Report jobs: run a whole analysis, write each answer, return the headline.

Each report is a folder of CSV part files with a header under the job's
output folder.  Answers that do not depend on each other are written by
concurrent Spark jobs.  Ranked and single-row reports are written as one part (they
hold at most ``k`` rows); reports that grow with the data stay partitioned.
The returned DataFrame reads the headline report back, so it does not run
the analysis a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators import businesses as listing_ops
from reviewlens.operators import catalog, graph, landing
from reviewlens.operators import reviews as review_ops
from reviewlens.concurrency import run_all
from reviewlens.session import work_dir
from reviewlens.sources import files
from reviewlens.sources.tables import businesses, friendships, raw_lines, reviews


def _write(df: DataFrame, path: str, small: bool = False) -> None:
    files.write_csv(df.coalesce(1) if small else df, path)


def _output(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    """The caller's output folder, or a fresh one under the shared folder.

    Reports never replace existing content: writing into a folder that
    already holds a report fails instead.
    """
    return output_dir or work_dir(spark, purpose)


def review_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct reviewers, mean length, rankings, yearly volume, first/last, correlation.

    The headline answers come from one per-user aggregate
    (``review_summary``); the business ranking and yearly counts are their
    own aggregates.  Writes ``summary``, ``user_count``, ``avg_length``,
    ``top_businesses``, ``reviews_per_year``, ``first_last_review`` and
    ``correlation``.
    """
    out = _output(spark, output_dir, "review-report")
    table = reviews(spark, data_dir)
    summary_path = f"{out}/summary"
    summary = review_ops.review_summary(table)
    run_all([
        lambda: summary.write.parquet(summary_path),
        lambda: _write(review_ops.top_businesses(table, 10), f"{out}/top_businesses", small=True),
        lambda: _write(review_ops.reviews_per_year(table), f"{out}/reviews_per_year", small=True),
    ])
    saved = spark.read.parquet(summary_path)
    run_all([
        lambda: _write(saved.select("user_count"), f"{out}/user_count", small=True),
        lambda: _write(saved.select("avg_length"), f"{out}/avg_length", small=True),
        lambda: _write(saved.select("first_review", "last_review"), f"{out}/first_last_review", small=True),
        lambda: _write(saved.select("pearson_r"), f"{out}/correlation", small=True),
    ])
    return saved


def business_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean rating per city, ten most frequent categories, postal centroids.

    Writes ``avg_stars_by_city``, ``top_categories`` and ``postal_centroids``;
    returns the per-city ratings.
    """
    out = _output(spark, output_dir, "business-report")
    table = businesses(spark, data_dir)
    city_path = f"{out}/avg_stars_by_city"
    city = listing_ops.avg_stars_by_city(table)
    run_all([
        lambda: city.write.parquet(f"{out}/_avg_stars_by_city"),
        lambda: _write(listing_ops.top_categories(table, 10), f"{out}/top_categories", small=True),
        lambda: _write(listing_ops.postal_centroids(table), f"{out}/postal_centroids"),
    ])
    saved = spark.read.parquet(f"{out}/_avg_stars_by_city")
    _write(saved, city_path)
    return saved


def graph_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top ten users by out- and in-degree, and mean and median degree per direction.

    Writes ``top_out_degree``, ``top_in_degree`` and ``degree_summary``
    (header ``operation,value``); returns the four statistics.
    """
    out = _output(spark, output_dir, "graph-report")
    edges = friendships(spark, data_dir)
    stats_path = f"{out}/degree_summary"
    run_all([
        lambda: _write(graph.top_out_degree(edges, 10), f"{out}/top_out_degree", small=True),
        lambda: _write(graph.top_in_degree(edges, 10), f"{out}/top_in_degree", small=True),
        lambda: _write(graph.degree_summary(edges), stats_path, small=True),
    ])
    return files.read_csv(spark, stats_path, "operation string, value double")


def sql_session_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Views, the documented join saved as ``temporary_table``, and a user ranking.

    Registers ``businesses`` and ``reviewers``, runs the join in SQL, saves it
    as ``temporary_table``, reads it back, and writes the twenty users with
    the most review rows (``reviewed``, ties by id) to ``top_reviewers``.
    Returns the join read back from the view.
    """
    out = _output(spark, output_dir, "sql-session-report")
    catalog.register_views(spark, businesses(spark, data_dir), reviews(spark, data_dir))
    joined = spark.sql(catalog.BUSINESS_REVIEW_JOIN_SQL)
    saved = catalog.saved_result_view(spark, joined, "temporary_table")
    ranking = spark.sql(catalog.TOP_REVIEWERS_SQL).limit(20)
    rank = F.row_number().over(
        Window.orderBy(F.col("reviewed").desc(), F.col("user_id").asc_nulls_last())
    )
    _write(ranking.select(rank.alias("rank"), "user_id", "reviewed"), f"{out}/top_reviewers", small=True)
    return saved


def row_count_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Data lines per landing data set, written with header ``dataset_name,row_count``."""
    out = _output(spark, output_dir, "row-count-report")
    path = f"{out}/row_counts"
    _write(landing.row_count_report(raw_lines(spark, data_dir)), path, small=True)
    return files.read_csv(spark, path, "dataset_name string, row_count long")
