"""Latest earlier review by a friend: ties, equal times, days apart, odd rows."""

from __future__ import annotations

import random

from reviewlens.operators.word_of_mouth import friend_reviews, last_friend_review
from reviewlens.sources.tables import FRIENDSHIP_SCHEMA, REVIEW_SCHEMA

from tests import brute
from tests.helpers import assert_same_rows, rows_of


def _frames(spark, reviews, edges):
    rows = [(review, user, business, None, None if second is None else f"{second}.000000") for review, user, business, second in reviews]
    return spark.createDataFrame(rows, REVIEW_SCHEMA), spark.createDataFrame(edges, FRIENDSHIP_SCHEMA)


def _plain(reviews, edges):
    rows = {r for r in reviews if None not in r}
    expected = []
    for review, user, business, second in rows:
        friends = {b for a, b in edges if a == user and b not in (None, user)}
        earlier = [(-s, u, r) for r, u, b, s in rows if u in friends and b == business and s < second]
        if earlier:
            when, friend, friend_review = min(earlier)
            expected.append((review, user, business, brute.wall(second), friend, friend_review, brute.wall(-when)))
    return expected


def test_ties_and_equal_times(spark):
    day = 86_400
    reviews = [
        ("r1", "ann", "b", 5 * day), ("r2", "bob", "b", 2 * day), ("r3", "cat", "b", 2 * day), ("r0", "cat", "b", 2 * day),
        ("r4", "bob", "b", 5 * day), ("r5", "ann", "b", 5 * day + 1), ("r6", "bob", "other", 4 * day), ("r7", "cat", "b", None),
    ]
    edges = [("ann", "bob"), ("ann", "cat"), ("ann", "ann"), ("ann", None), ("ann", "bob")]
    got = {r[0]: r[4:6] for r in rows_of(last_friend_review(*_frames(spark, reviews * 2, edges)))}
    assert got == {"r1": ("bob", "r2"), "r5": ("bob", "r4")}


def test_equals_all_pairs(spark):
    pick = random.Random(3)
    users = [f"u{n}" for n in range(12)]
    # Times before 1970 and many reviews of one business by one author included.
    reviews = [
        (f"r{n % 350}", pick.choice(users[:2] + users), pick.choice(["hot", "hot", "b1", "b2", None]), pick.randrange(-3, 9) * 40_000 + pick.randrange(3))
        for n in range(400)
    ]
    edges = [(pick.choice(users), pick.choice([*users, None])) for _ in range(50)] + [("u0", u) for u in users]
    expected = _plain(reviews, edges)
    assert len(expected) > 50
    assert_same_rows(rows_of(last_friend_review(*_frames(spark, reviews, edges))), expected)


def test_empty_tables(spark):
    assert last_friend_review(*_frames(spark, [], [])).count() == 0


def test_busy_friend_is_not_repeated_for_every_author(spark):
    # Made-up: a friend with 400 reviews of one business, and 30 authors with one or two.
    times = [("star", "b", 10 * n, f"s{n:03d}") for n in range(400)]
    times += [(f"u{n}", "b", 100 * n + 5 + extra, f"r{n}-{extra}") for n in range(30) for extra in range(1 + n % 2)]
    frame = spark.createDataFrame(times, "user_id string, business_id string, second long, review_id string")
    edges = [(f"u{n}", "star") for n in range(30)] + [("star", f"u{n}") for n in range(30)]
    found = rows_of(friend_reviews(frame, spark.createDataFrame(edges, FRIENDSHIP_SCHEMA)))
    assert len(found) == 2 * 45
    assert ("u3", "b", 300, "star", "s030") in found and ("star", "b", 305, "u3", "r3-0") in found
