"""Reviews and ratings joined as they arrive, in any order and with restarts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from reviewlens.plans import stream_jobs
from reviewlens.sources.tables import REVIEW_RATING_SCHEMA, REVIEW_SCHEMA
from reviewlens.streaming import ratings as rating_streams
from reviewlens.streaming import reviews as review_streams

from tests.helpers import assert_same_rows, rows_of
from tests.tables import load


def _means(reviews, ratings):
    """(business, pairs, mean stars) over (review, business) and (review, stars) rows."""
    stars, pairs = defaultdict(set), set()
    for review, given in ratings:
        stars[review].add(given)
    for review, business in reviews:
        pairs |= {(business, review, s) for s in stars[review] if s is not None and business is not None}
    found = defaultdict(list)
    for business, _, given in pairs:
        found[business].append(given)
    return [(b, len(s), sum(s) / len(s)) for b, s in found.items()]


# Which side's rows arrive at each start of the stream: r for reviews, s for stars.
@pytest.mark.parametrize("order", [["r", "s"], ["s", "r", "rs"], ["rs", "s", "r", ""]])
def test_either_side_may_come_first(spark, scratch_dir, order):
    reviews = [(f"r{i}", "busy" if i % 3 else f"b{i}") for i in range(40)] + [("r1", "other"), ("r2", None), ("r3", "busy")]
    ratings = [(f"r{i}", i % 5 + 1) for i in range(5, 45)] + [("r7", 1), ("r8", None), ("r9", 5), ("r9", 5)]
    sides = {"r": (reviews, 0), "s": (ratings, 0)}
    parts = {side: sum(side in step for step in order) for side in "rs"}
    sink, checkpoint = f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"
    for side in "rs":
        os.makedirs(f"{scratch_dir}/{side}")
    for number, step in enumerate(order):
        for side in step:
            rows, done = sides[side]
            part = rows[done :: parts[side]]
            sides[side] = rows, done + 1
            if side == "r":
                frame = spark.createDataFrame([(r, "u", b, "", "") for r, b in part], REVIEW_SCHEMA)
            else:
                frame = spark.createDataFrame(part, REVIEW_RATING_SCHEMA)
            frame.repartition(2).write.mode("append").parquet(f"{scratch_dir}/{side}")
        streams = review_streams.review_stream(spark, f"{scratch_dir}/r", None, 1), rating_streams.rating_stream(spark, f"{scratch_dir}/s", None, 1)
        rating_streams.run_listing_ratings(*streams, sink, checkpoint)
        if number == 1:
            rating_streams.compact_listing_ratings(spark, sink)
    assert_same_rows(rows_of(rating_streams.read_listing_ratings(spark, sink)), _means(reviews, ratings))


def test_stored_ratings(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    expected = _means([(r["review_id"], r["business_id"]) for r in load(data_dir, "reviews")], [(r["review_id"], r["stars"]) for r in load(data_dir, "review_ratings")])
    assert_same_rows(rows_of(stream_jobs.stream_listing_ratings(spark, data_dir)), expected)
