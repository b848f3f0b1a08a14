"""Review jobs against plain-Python statements of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict

from reviewlens.plans import review_jobs

from tests import brute
from tests.helpers import assert_same_rows, rows_of
from tests.tables import load


def test_decode_and_lengths(spark, table_dir):
    reviews = load(table_dir, "reviews")
    got = rows_of(review_jobs.decode_reviews(spark, table_dir))
    assert_same_rows(got, [(r["review_id"], brute.decode(r["review_text"])) for r in reviews])
    got = rows_of(review_jobs.review_lengths(spark, table_dir))
    assert_same_rows(got, [(r["review_id"], brute.length(r["review_text"])) for r in reviews])


def test_times(spark, table_dir):
    reviews = load(table_dir, "reviews")
    got = rows_of(review_jobs.review_timestamps(spark, table_dir))
    expected = [
        (r["review_id"], brute.seconds(r["review_date"]), brute.wall(brute.seconds(r["review_date"])))
        for r in reviews
    ]
    assert_same_rows(got, expected)
    got = rows_of(review_jobs.review_years(spark, table_dir))
    assert_same_rows(got, [(r["review_id"], brute.year(r["review_date"])) for r in reviews])
    got = rows_of(review_jobs.review_iso_times(spark, table_dir))
    assert_same_rows(got, [(r["review_id"], brute.iso(brute.seconds(r["review_date"]))) for r in reviews])


def test_counts_per_key(spark, table_dir):
    reviews = load(table_dir, "reviews")
    per_business = Counter(r["business_id"] for r in reviews)
    assert_same_rows(rows_of(review_jobs.reviews_per_business(spark, table_dir)), list(per_business.items()))
    per_user = Counter(r["user_id"] for r in reviews)
    assert_same_rows(rows_of(review_jobs.reviews_per_user(spark, table_dir)), list(per_user.items()))
    per_year = Counter(brute.year(r["review_date"]) for r in reviews)
    assert_same_rows(rows_of(review_jobs.reviews_per_year(spark, table_dir)), list(per_year.items()))
    users = {r["user_id"] for r in reviews if r["user_id"] is not None}
    assert_same_rows(rows_of(review_jobs.distinct_reviewers(spark, table_dir)), [(u,) for u in users])
    assert rows_of(review_jobs.distinct_reviewer_count(spark, table_dir)) == [(len(users),)]


def test_lengths_and_correlation(spark, table_dir):
    reviews = load(table_dir, "reviews")
    lengths = [brute.length(r["review_text"]) for r in reviews]
    (avg,) = rows_of(review_jobs.avg_review_length(spark, table_dir))[0]
    assert abs(avg - brute.mean(lengths)) < 1e-9
    by_user = defaultdict(list)
    for r, n in zip(reviews, lengths):
        by_user[r["user_id"]].append(n)
    expected = [(u, brute.mean(v)) for u, v in by_user.items()]
    assert_same_rows(rows_of(review_jobs.avg_length_per_user(spark, table_dir)), expected)
    activity = [(u, len(v), brute.mean(v)) for u, v in by_user.items() if u is not None]
    assert_same_rows(rows_of(review_jobs.user_activity(spark, table_dir)), activity)
    points = [(float(c), m) for _, c, m in activity if m is not None]
    (r,) = rows_of(review_jobs.activity_length_correlation(spark, table_dir))[0]
    expected_r = brute.pearson(points)
    assert (r is None and expected_r is None) or abs(r - expected_r) < 1e-9


def test_first_last(spark, table_dir):
    reviews = load(table_dir, "reviews")
    secs = [s for s in (brute.seconds(r["review_date"]) for r in reviews) if s is not None]
    got = rows_of(review_jobs.first_last_review(spark, table_dir))
    assert got == [(brute.iso(min(secs)), brute.iso(max(secs)))]


def test_rankings(spark, table_dir):
    reviews = load(table_dir, "reviews")
    per_business = Counter(r["business_id"] for r in reviews)
    order = sorted(per_business.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    expected = [(i + 1, k, v) for i, (k, v) in enumerate(order[:10])]
    assert rows_of(review_jobs.top_businesses(spark, table_dir)) == expected
    per_user = Counter(r["user_id"] for r in reviews)
    order = sorted(per_user.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    expected = [(i + 1, k, v) for i, (k, v) in enumerate(order[:20])]
    assert rows_of(review_jobs.top_reviewers(spark, table_dir)) == expected


def test_per_year_activity(spark, table_dir):
    reviews = load(table_dir, "reviews")
    groups = defaultdict(list)
    for r in reviews:
        groups[brute.year(r["review_date"])].append(brute.length(r["review_text"]))
    expected = [(y, len(v), brute.mean(v)) for y, v in groups.items()]
    assert_same_rows(rows_of(review_jobs.avg_length_per_year(spark, table_dir)), expected)
    groups = defaultdict(list)
    for r in reviews:
        if r["user_id"] is not None:
            groups[(r["user_id"], brute.year(r["review_date"]))].append(brute.length(r["review_text"]))
    expected = [(u, y, len(v), brute.mean(v)) for (u, y), v in groups.items()]
    assert_same_rows(rows_of(review_jobs.user_year_activity(spark, table_dir)), expected)


def test_distinct_rows(spark, table_dir):
    reviews = load(table_dir, "reviews")
    cols = ("review_id", "user_id", "business_id", "review_text", "review_date")
    expected = {tuple(r[c] for c in cols) for r in reviews}
    assert_same_rows(rows_of(review_jobs.distinct_review_rows(spark, table_dir)), list(expected))
