"""Similar reviewers against an all-pairs statement."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from reviewlens.operators.similarity import similar_reviewers
from reviewlens.plans import review_jobs
from reviewlens.sources.tables import REVIEW_SCHEMA

from tests.helpers import assert_same_rows, rows_of
from tests.tables import load


def _pairs(rows, threshold):
    sets = defaultdict(set)
    for user, business in rows:
        if user is not None and business is not None:
            sets[user].add(business)
    out = []
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out.append((a, b, j))
    return out


@pytest.mark.parametrize("threshold", [0.2, 0.8])
def test_stored_tables(spark, table_dir, threshold):
    rows = [(r["user_id"], r["business_id"]) for r in load(table_dir, "reviews")]
    got = rows_of(review_jobs.similar_reviewers(spark, table_dir, threshold))
    assert_same_rows(got, _pairs(rows, threshold))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_made_up_sets(spark, threshold):
    # Made-up reviewers: identical sets, a hot business, near misses.
    rows = [("u1", "hot"), ("u2", "hot"), ("u3", "hot"), ("u1", "x"), ("u2", "x"),
            ("u4", "a"), ("u4", "b"), ("u4", "c"), ("u4", "d"), ("u4", "e"),
            ("u5", "a"), ("u5", "b"), ("u5", "c"), ("u5", "d"), ("u5", "hot"),
            ("u6", "a"), ("u6", "a"), (None, "a"), ("u7", None)]
    df = spark.createDataFrame([(f"r{i}", u, b, None, None) for i, (u, b) in enumerate(rows)], REVIEW_SCHEMA)
    assert_same_rows(rows_of(similar_reviewers(df, threshold)), _pairs(rows, threshold))
