"""The stored review table: contents, rejected rows, repeated and failed builds."""

from __future__ import annotations

from collections import defaultdict

import pytest

from reviewlens.operators import mart
from reviewlens.plans import rating_jobs
from reviewlens.sources.tables import BUSINESS_SCHEMA, REVIEW_RATING_SCHEMA, REVIEW_SCHEMA

from tests import brute
from tests.helpers import assert_same_rows, rows_of
from tests.tables import load


def _expected(table_dir):
    known = {b["business_id"] for b in load(table_dir, "businesses")}
    stars = defaultdict(set)
    for r in load(table_dir, "review_ratings"):
        if r["stars"] is not None:
            stars[r["review_id"]].add(r["stars"])
    accepted, rejected = [], []
    for row in {tuple(r.values()) for r in load(table_dir, "reviews")}:
        review, user, business, body, date = row
        time = brute.wall(brute.seconds(date))
        if business is None or business not in known:
            rejected.append((*row, mart.NO_LISTING))
        elif time is None:
            rejected.append((*row, mart.NO_TIME))
        else:
            accepted.append((review, user, business, brute.decode(body), time, time.year, brute.mean(stars[review])))
    return accepted, rejected


def test_accepted_and_rejected_rows(spark, table_dir, scratch_dir):
    accepted, rejected = _expected(table_dir)
    got = rows_of(rating_jobs.build_review_mart(spark, table_dir, scratch_dir))
    assert_same_rows(got, accepted)
    assert_same_rows(rows_of(mart.read_rejected_reviews(spark, scratch_dir)), rejected)


def _tables(spark, reviews, ratings=()):
    listing = ("b1", "Made-up Diner", *[None] * 9)
    return (
        spark.createDataFrame([listing, listing], BUSINESS_SCHEMA),
        spark.createDataFrame(list(reviews), REVIEW_SCHEMA),
        spark.createDataFrame(list(ratings), REVIEW_RATING_SCHEMA),
    )


def test_second_build_replaces_the_first(spark, scratch_dir):
    first = [("r1", "u1", "b1", "aGk", "0.0"), ("r2", "u1", "b1", "aGk", "86400")]
    ratings = [("r1", 4), ("r1", 4), ("r1", 1), ("r2", None)]
    mart.build_review_mart(*_tables(spark, first, ratings), scratch_dir)
    before = rows_of(mart.read_review_mart(spark, scratch_dir))
    assert {(r[0], r[5]) for r in before} == {("r1", 2.5), ("r2", None)}
    mart.build_review_mart(*_tables(spark, first * 2, ratings), scratch_dir)
    assert_same_rows(rows_of(mart.read_review_mart(spark, scratch_dir)), before)
    counts = mart.build_review_mart(*_tables(spark, first[:1] + [("r3", None, None, None, None)]), scratch_dir)
    assert counts == {"distinct_rows": 2, "accepted_rows": 1, "rejected_rows": 1}
    assert [r[0] for r in rows_of(mart.read_review_mart(spark, scratch_dir))] == ["r1"]


def test_failed_build_leaves_the_table(spark, scratch_dir, monkeypatch):
    mart.build_review_mart(*_tables(spark, [("r1", "u1", "b1", "aGk", "0")]), scratch_dir)
    # Ratings that multiply rows, as a faulty source would.
    monkeypatch.setattr(mart, "mean_stars", lambda ratings: ratings)
    with pytest.raises(RuntimeError, match="add up"):
        mart.build_review_mart(*_tables(spark, [("r2", "u1", "b1", "aGk", "0")], [("r2", 1), ("r2", 5)]), scratch_dir)
    assert [r[0] for r in rows_of(mart.read_review_mart(spark, scratch_dir))] == ["r1"]


def test_empty_tables(spark, scratch_dir):
    counts = mart.build_review_mart(*_tables(spark, []), scratch_dir)
    assert set(counts.values()) == {0}
    assert mart.read_review_mart(spark, scratch_dir).count() == 0
