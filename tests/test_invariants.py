"""Invariants: counts add up, and partitioning or time zone never change answers."""

from __future__ import annotations

from reviewlens.operators import graph, reviews as review_ops
from reviewlens.plans import graph_jobs, listing_jobs, review_jobs
from reviewlens.sources.tables import friendships, reviews

from tests.helpers import assert_same_rows, rows_of


def test_counts_sum_to_rows(spark, table_dir):
    n = reviews(spark, table_dir).count()
    for job in (review_jobs.reviews_per_business, review_jobs.reviews_per_year, review_jobs.reviews_per_user):
        assert sum(r[1] for r in rows_of(job(spark, table_dir))) == n
    edges = friendships(spark, table_dir)
    assert sum(r[1] for r in rows_of(graph_jobs.out_degrees(spark, table_dir))) == edges.where("src_user_id IS NOT NULL").count()
    assert sum(r[1] for r in rows_of(graph_jobs.in_degrees(spark, table_dir))) == edges.where("dst_user_id IS NOT NULL").count()
    for direction, column in (("out", "src_user_id"), ("in", "dst_user_id")):
        dist = [r for r in rows_of(graph_jobs.degree_distribution(spark, table_dir)) if r[0] == direction]
        assert sum(d * c for _, d, c in dist) == edges.where(f"{column} IS NOT NULL").count()
    rollup = rows_of(listing_jobs.city_year_rollup(spark, table_dir))
    total = [r[3] for r in rollup if r[0] == "all"]
    assert len(total) == 1 and total[0] <= n


def test_partitioning_never_changes_answers(spark, table_dir):
    table = reviews(spark, table_dir)
    spread = table.repartition(13, "review_id")
    for op in (review_ops.user_activity, review_ops.reviews_per_year, review_ops.first_last_review,
               review_ops.activity_length_correlation):
        assert_same_rows(rows_of(op(spread)), rows_of(op(table)))
    edges = friendships(spark, table_dir)
    assert_same_rows(rows_of(graph.degree_summary(edges.repartition(7))), rows_of(graph.degree_summary(edges)))


def test_time_zone_never_changes_answers(spark, table_dir):
    previous = spark.conf.get("spark.sql.session.timeZone")
    jobs = (review_jobs.review_timestamps, review_jobs.review_iso_times, review_jobs.reviews_per_year,
            review_jobs.first_last_review)
    expected = [rows_of(job(spark, table_dir)) for job in jobs]
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata", "Pacific/Chatham"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for job, want in zip(jobs, expected):
                assert_same_rows(rows_of(job(spark, table_dir)), want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
