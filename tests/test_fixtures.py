"""Small hand-built tables with answers worked out by hand.

All ids, names and texts below are made up for the tests.
"""

from __future__ import annotations

import pytest

from reviewlens.operators import businesses as listing_ops
from reviewlens.operators import graph, joins
from reviewlens.operators import reviews as review_ops
from reviewlens.sources.tables import BUSINESS_SCHEMA, FRIENDSHIP_SCHEMA, REVIEW_SCHEMA

from tests.helpers import assert_same_rows, rows_of

LISTINGS = [
    ("b1", "Blue Door", "Elm St", "Tempe", "AZ", "85281", 33.0, -112.0, 5.0, 3, "Restaurants, Bars"),
    ("4b", "Corner Shop", "Oak St, Unit 4", "Tempe", "AZ", "85281", 34.0, -111.0, 2.0, 2,
     "Shopping, Food, Restaurants"),
    ("b3", "Le Spa", "Rue A", "Montréal", "QC", "H2X", 45.5, -73.5, 4.0, 0, "Beauty & Spas"),
    ("b4", "Taco  Bar", "Pine St", "Tempe ", "AZ", "01234", 40.0, -100.0, 1.0, 0, "Food, Restaurants"),
    ("b5", "Garage", "Ash St", "Laval, QC", "QC", "H2X", 46.5, -74.5, 3.0, 0, "NULL"),
    ("b6", "Kiosk", "NULL", "NULL", "NV", "NULL", 36.0, -115.0, 2.0, 0, "Shopping"),
]

REVIEWS = [
    ("r1", "u1", "b1", "Z29vZA==", "1356998399.999999"),
    ("r2", "u1", "b1", "dG9vIHNsb3c=", "1356998400.000000"),
    ("r3", "u1", "4b", "bWVo", "1356998460"),
    ("r4", "8u", "b1", "Y2Fmw6k=", "1103485644.000000"),
    ("r5", "8u", "4b", "b2sg8J+YgA==", "1542215456.000000"),
    ("r6", "u3", "b9", "bmV2ZXIgYWdhaW4=", "1347033511.000000"),
]

EDGES = [
    ("u1", "8u"), ("u1", "u3"), ("u1", "u4"), ("u1", "u4"),
    ("8u", "u3"), ("8u", "u4"), ("u3", "u3"), ("u5", "u3"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(LISTINGS, BUSINESS_SCHEMA),
        spark.createDataFrame(REVIEWS, REVIEW_SCHEMA),
        spark.createDataFrame(EDGES, FRIENDSHIP_SCHEMA),
    )


def test_decoding_and_lengths(tables):
    _, reviews, _ = tables
    texts = dict(rows_of(review_ops.decode_reviews(reviews)))
    assert texts == {"r1": "good", "r2": "too slow", "r3": "meh", "r4": "café", "r5": "ok 😀", "r6": "never again"}
    assert dict(rows_of(review_ops.review_lengths(reviews))) == {"r1": 4, "r2": 8, "r3": 3, "r4": 4, "r5": 4, "r6": 11}
    (avg,) = rows_of(review_ops.avg_review_length(reviews))[0]
    assert avg == pytest.approx(34 / 6)


def test_odd_bodies(spark):
    # Made-up bodies: url-safe letters, junk, invalid UTF-8, CRLF breaks.
    rows = [("a", "Pz8_"), ("b", "a"), ("c", "Yf8="), ("d", "Zm9v\r\nYmFy"), ("e", ""), ("f", None), ("g", "Zm9v!")]
    df = spark.createDataFrame([(i, None, None, body, None) for i, body in rows], REVIEW_SCHEMA)
    got = dict(rows_of(review_ops.decode_reviews(df)))
    assert got == {"a": "???", "b": None, "c": "a�", "d": "foobar", "e": "", "f": None, "g": "foo"}


def test_years_and_extremes(tables):
    _, reviews, _ = tables
    years = dict(rows_of(review_ops.reviews_per_year(reviews)))
    assert years == {2004: 1, 2012: 2, 2013: 2, 2018: 1}
    assert rows_of(review_ops.first_last_review(reviews)) == [("2004-12-19T19:47:24", "2018-11-14T17:10:56")]


def test_time_zone_never_matters(spark):
    df = spark.createDataFrame([("r", None, None, None, "1362882600")], REVIEW_SCHEMA)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert rows_of(review_ops.review_iso_times(df)) == [("r", "2013-03-10T02:30:00")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_user_activity_and_correlation(tables):
    _, reviews, _ = tables
    assert_same_rows(
        rows_of(review_ops.user_activity(reviews)),
        [("u1", 3, 5.0), ("8u", 2, 4.0), ("u3", 1, 11.0)],
    )
    (r,) = rows_of(review_ops.activity_length_correlation(reviews))[0]
    assert r == pytest.approx(-0.792406, abs=1e-6)


def test_equal_counts_give_null_correlation(spark):
    rows = [("r1", "a", "b", "Zm9v", "1"), ("r2", "b", "b", "Zm9vYmFy", "2")]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    assert rows_of(review_ops.activity_length_correlation(df)) == [(None,)]


def test_listing_answers(tables):
    listings, _, _ = tables
    assert_same_rows(
        rows_of(listing_ops.avg_stars_by_city(listings)),
        [("Tempe", 3.5), ("Tempe ", 1.0), ("Montréal", 4.0), ("Laval, QC", 3.0), (None, 2.0)],
    )
    assert_same_rows(
        rows_of(listing_ops.postal_centroids(listings)),
        [("85281", 33.5, -111.5), ("H2X", 46.0, -74.0), ("01234", 40.0, -100.0), (None, 36.0, -115.0)],
    )
    assert rows_of(listing_ops.top_categories(listings, 10)) == [
        (1, "Restaurants", 3), (2, "Food", 2), (3, "Shopping", 2), (4, "Bars", 1), (5, "Beauty & Spas", 1),
    ]
    tokens = [t for _, p, t in sorted(rows_of(listing_ops.split_tokens(listings))) if _ == "b4"]
    assert tokens == ["Taco", "", "Bar"]


def test_rankings(tables):
    _, reviews, edges = tables
    assert rows_of(review_ops.top_businesses(reviews, 10)) == [(1, "b1", 3), (2, "4b", 2), (3, "b9", 1)]
    assert rows_of(graph.top_out_degree(edges, 10)) == [(1, "u1", 4), (2, "8u", 2), (3, "u3", 1), (4, "u5", 1)]
    assert rows_of(graph.top_in_degree(edges, 10)) == [(1, "u3", 4), (2, "u4", 3), (3, "8u", 1)]


def test_degree_summary(tables):
    _, _, edges = tables
    assert_same_rows(
        rows_of(graph.degree_summary(edges)),
        [("mean_src", 2.0), ("mean_dst", 8 / 3), ("median_src", 1.5), ("median_dst", 3.0)],
    )


def test_join_drops_unknown_business(tables):
    listings, reviews, _ = tables
    joined = rows_of(joins.business_reviews(listings, reviews))
    assert len(joined) == 5 and "r6" not in {r[2] for r in joined}
