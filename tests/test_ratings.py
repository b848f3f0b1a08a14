"""Analyses over time against plain-Python statements of their rules."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from reviewlens.plans import rating_jobs

from tests.helpers import assert_same_rows, rows_of
from tests.tables import load


def _time(review):
    head = (review["review_date"] or "").split(".")[0]
    return datetime.fromtimestamp(int(head), timezone.utc) if head.lstrip("+-").isdigit() else None


def _mean(values):
    return sum(values) / len(values) if values else None


@pytest.fixture()
def tables(table_dir):
    dated = [(r, _time(r)) for r in load(table_dir, "reviews")]
    stars = defaultdict(set)
    for r in load(table_dir, "review_ratings"):
        if r["stars"] is not None:
            stars[r["review_id"]].add(r["stars"])
    return [(r, t) for r, t in dated if t], stars


def test_retention(spark, table_dir, tables):
    years = defaultdict(set)
    for r, t in tables[0]:
        if r["user_id"] is not None:
            years[r["user_id"]].add(t.year)
    active, cohort = defaultdict(int), defaultdict(int)
    for found in years.values():
        cohort[min(found)] += 1
        for y in found:
            active[min(found), y] += 1
    expected = [(c, y, cohort[c], n, n / cohort[c]) for (c, y), n in active.items()]
    assert_same_rows(rows_of(rating_jobs.reviewer_retention(spark, table_dir)), expected)


def test_rating_drift(spark, table_dir, tables):
    reviews, stars = tables
    listing, cities = defaultdict(set), defaultdict(set)
    for r, t in reviews:
        listing[r["business_id"], t.year] |= {(r["review_id"], s) for s in stars[r["review_id"]]}
    for b in load(table_dir, "businesses"):
        cities[b["business_id"]].add(None if b["city"] in ("", "NULL") else b["city"])
    city = defaultdict(list)
    for (b, year), pairs in listing.items():
        for c in cities.get(b, ()) if pairs else ():
            city[c, year].append(_mean([s for _, s in pairs]))
    expected = [
        (c, y, _mean(v), _mean(city[c, y - 1]), _mean(v) - _mean(city[c, y - 1])) for (c, y), v in list(city.items()) if city.get((c, y - 1))
    ]
    assert_same_rows(rows_of(rating_jobs.rating_drift_by_city(spark, table_dir)), expected)


def test_surges(spark, table_dir, tables):
    reviews, stars = tables
    weeks = defaultdict(lambda: defaultdict(set))
    for r, t in reviews:
        if r["business_id"] is not None:
            monday = t.date() - timedelta(days=t.weekday())
            weeks[r["business_id"]][monday].add(r["review_id"])

    def rating(ids):
        return _mean([s for i in ids for s in stars[i]])

    expected = []
    for business, found in weeks.items():
        for monday, ids in found.items():
            usual = sum(len(found.get(monday - timedelta(weeks=n), ())) for n in range(1, 13)) / 12
            if len(ids) >= 3 and len(ids) > 3 * usual:
                earlier = set().union(*(v for m, v in found.items() if m < monday))
                expected.append((business, monday, len(ids), usual, rating(ids), rating(earlier)))
    assert all(isinstance(row[1], date) for row in expected)
    assert_same_rows(rows_of(rating_jobs.review_surges(spark, table_dir)), expected)
