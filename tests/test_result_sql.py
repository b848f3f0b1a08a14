"""Jobs compared with the DuckDB SQL that states their results."""

from __future__ import annotations

import os

import duckdb
import pytest

from reviewlens.plans import catalog_jobs, graph_jobs, listing_jobs, review_jobs, stream_jobs
from reviewlens.plans import result_sql as sql

from tests.helpers import assert_same_rows, rows_of

CASES = {
    "reviews_per_business": (review_jobs.reviews_per_business, sql.REVIEWS_PER_BUSINESS_SQL),
    "reviews_per_user": (review_jobs.reviews_per_user, sql.REVIEWS_PER_USER_SQL),
    "distinct_reviewers": (review_jobs.distinct_reviewers, sql.DISTINCT_REVIEWERS_SQL),
    "distinct_reviewer_count": (review_jobs.distinct_reviewer_count, sql.DISTINCT_REVIEWER_COUNT_SQL),
    "reviews_per_year": (review_jobs.reviews_per_year, sql.REVIEWS_PER_YEAR_SQL),
    "review_years": (review_jobs.review_years, sql.REVIEW_YEARS_SQL),
    "review_iso_times": (review_jobs.review_iso_times, sql.REVIEW_ISO_TIMES_SQL),
    "first_last_review": (review_jobs.first_last_review, sql.FIRST_LAST_REVIEW_SQL),
    "top_businesses": (review_jobs.top_businesses, sql.TOP_BUSINESSES_SQL),
    "top_reviewers": (review_jobs.top_reviewers, sql.TOP_REVIEWERS_SQL),
    "distinct_review_rows": (review_jobs.distinct_review_rows, sql.DISTINCT_REVIEW_ROWS_SQL),
    "business_reviews": (listing_jobs.business_reviews, sql.BUSINESS_REVIEWS_SQL),
    "saved_result_view": (catalog_jobs.saved_result_view, sql.BUSINESS_REVIEWS_SQL),
    "sql_over_views": (catalog_jobs.sql_over_views, sql.BUSINESS_REVIEWS_SQL),
    "preview_rows": (listing_jobs.preview_rows, sql.PREVIEW_ROWS_SQL),
    "orphan_reviews": (listing_jobs.orphan_reviews, sql.ORPHAN_REVIEWS_SQL),
    "businesses_without_reviews": (listing_jobs.businesses_without_reviews, sql.BUSINESSES_WITHOUT_REVIEWS_SQL),
    "review_count_mismatch": (listing_jobs.review_count_mismatch, sql.REVIEW_COUNT_MISMATCH_SQL),
    "explode_categories": (listing_jobs.explode_categories, sql.EXPLODE_CATEGORIES_SQL),
    "category_counts": (listing_jobs.category_counts, sql.CATEGORY_COUNTS_SQL),
    "top_categories": (listing_jobs.top_categories, sql.TOP_CATEGORIES_SQL),
    "avg_stars_by_city": (listing_jobs.avg_stars_by_city, sql.AVG_STARS_BY_CITY_SQL),
    "postal_centroids": (listing_jobs.postal_centroids, sql.POSTAL_CENTROIDS_SQL),
    "city_review_volume": (listing_jobs.city_review_volume, sql.CITY_REVIEW_VOLUME_SQL),
    "category_review_volume": (listing_jobs.category_review_volume, sql.CATEGORY_REVIEW_VOLUME_SQL),
    "top_businesses_per_city": (listing_jobs.top_businesses_per_city, sql.TOP_BUSINESSES_PER_CITY_SQL),
    "city_year_rollup": (listing_jobs.city_year_rollup, sql.CITY_YEAR_ROLLUP_SQL),
    "out_degrees": (graph_jobs.out_degrees, sql.OUT_DEGREES_SQL),
    "in_degrees": (graph_jobs.in_degrees, sql.IN_DEGREES_SQL),
    "degree_means": (graph_jobs.degree_means, sql.DEGREE_MEANS_SQL),
    "degree_medians": (graph_jobs.degree_medians, sql.DEGREE_MEDIANS_SQL),
    "degree_summary": (graph_jobs.degree_summary, sql.DEGREE_SUMMARY_SQL),
    "degree_distribution": (graph_jobs.degree_distribution, sql.DEGREE_DISTRIBUTION_SQL),
    "top_out_degree": (graph_jobs.top_out_degree, sql.TOP_OUT_DEGREE_SQL),
    "top_in_degree": (graph_jobs.top_in_degree, sql.TOP_IN_DEGREE_SQL),
    "mutual_friendships": (graph_jobs.mutual_friendships, sql.MUTUAL_FRIENDSHIPS_SQL),
    "reviewer_degrees": (graph_jobs.reviewer_degrees, sql.REVIEWER_DEGREES_SQL),
    "last_friend_review": (graph_jobs.last_friend_review, sql.LAST_FRIEND_REVIEW_SQL),
    "stream_listing_ratings": (stream_jobs.stream_listing_ratings, sql.STREAM_LISTING_RATINGS_SQL),
    "row_counts": (catalog_jobs.row_counts, sql.ROW_COUNTS_SQL),
}


def _duckdb(table_dir):
    con = duckdb.connect()
    for name in ("businesses", "reviews", "review_ratings", "friendships", "raw_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(table_dir, name)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, table_dir, name):
    job, query = CASES[name]
    expected = _duckdb(table_dir).execute(query).fetchall()
    assert_same_rows(rows_of(job(spark, table_dir)), expected)
