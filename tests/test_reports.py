"""Report jobs write every answer and return their headline result."""

from __future__ import annotations

import os

from reviewlens.plans import catalog_jobs, graph_jobs, listing_jobs, reports, review_jobs
from reviewlens.sources.files import read_csv

from tests.helpers import assert_same_rows, rows_of


def _csv(spark, path, schema):
    return rows_of(read_csv(spark, path, schema))


def test_review_report(spark, table_dir, scratch_dir):
    out = f"{scratch_dir}/review"
    got = rows_of(reports.review_report(spark, table_dir, out))
    (user_count,) = rows_of(review_jobs.distinct_reviewer_count(spark, table_dir))[0]
    (avg_length,) = rows_of(review_jobs.avg_review_length(spark, table_dir))[0]
    first_last = rows_of(review_jobs.first_last_review(spark, table_dir))[0]
    (r,) = rows_of(review_jobs.activity_length_correlation(spark, table_dir))[0]
    assert_same_rows(got, [(user_count, avg_length, *first_last, r)])
    top = _csv(spark, f"{out}/top_businesses", "rank int, business_id string, review_count long")
    assert sorted(top) == rows_of(review_jobs.top_businesses(spark, table_dir))
    years = _csv(spark, f"{out}/reviews_per_year", "review_year long, review_count long")
    assert_same_rows(years, rows_of(review_jobs.reviews_per_year(spark, table_dir)))
    for name in ("user_count", "avg_length", "first_last_review", "correlation"):
        assert os.path.isdir(f"{out}/{name}")


def test_business_and_graph_reports(spark, table_dir, scratch_dir):
    got = reports.business_report(spark, table_dir, f"{scratch_dir}/business")
    assert_same_rows(rows_of(got), rows_of(listing_jobs.avg_stars_by_city(spark, table_dir)))
    top = _csv(spark, f"{scratch_dir}/business/top_categories", "rank int, category string, category_count long")
    assert sorted(top) == rows_of(listing_jobs.top_categories(spark, table_dir))
    got = reports.graph_report(spark, table_dir, f"{scratch_dir}/graph")
    assert_same_rows(rows_of(got), rows_of(graph_jobs.degree_summary(spark, table_dir)))
    top = _csv(spark, f"{scratch_dir}/graph/top_out_degree", "rank int, user_id string, degree long")
    assert sorted(top) == rows_of(graph_jobs.top_out_degree(spark, table_dir))
    header = open(next(
        os.path.join(f"{scratch_dir}/graph/degree_summary", f)
        for f in os.listdir(f"{scratch_dir}/graph/degree_summary") if f.endswith(".csv")
    )).readline().strip()
    assert header == "operation,value"


def test_sql_session_report(spark, table_dir, scratch_dir):
    got = reports.sql_session_report(spark, table_dir, f"{scratch_dir}/sql")
    assert_same_rows(rows_of(got), rows_of(listing_jobs.business_reviews(spark, table_dir)))
    assert spark.catalog.tableExists("temporary_table")
    top = _csv(spark, f"{scratch_dir}/sql/top_reviewers", "rank int, user_id string, reviewed long")
    assert sorted(top) == rows_of(review_jobs.top_reviewers(spark, table_dir))


def test_file_round_trips(spark, table_dir, scratch_dir):
    from reviewlens.sources.tables import businesses, reviews

    got = catalog_jobs.write_csv(spark, table_dir, f"{scratch_dir}/csv")
    assert_same_rows(rows_of(got), rows_of(businesses(spark, table_dir)), tol=0.0)
    got = catalog_jobs.write_delimited(spark, table_dir, f"{scratch_dir}/tsv")
    assert_same_rows(rows_of(got), rows_of(reviews(spark, table_dir)))
    got = catalog_jobs.write_delimited(spark, table_dir, f"{scratch_dir}/space", sep=" ", quote=None)
    assert_same_rows(rows_of(got), rows_of(reviews(spark, table_dir)))
