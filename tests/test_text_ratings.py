"""Stars read from words: accuracy on held-out reviews, who is scored, odd input."""

from __future__ import annotations

import base64
import math
import os
from collections import defaultdict

from reviewlens.operators.text_ratings import text_rating_model
from reviewlens.plans import model_jobs
from reviewlens.sources.tables import REVIEW_RATING_SCHEMA, REVIEW_SCHEMA

from tests import brute
from tests.helpers import rows_of
from tests.tables import load


def _labels(table_dir):
    stars = defaultdict(set)
    for r in load(table_dir, "review_ratings"):
        if r["stars"] is not None:
            stars[r["review_id"]].add(r["stars"])
    readable = {r["review_id"] for r in load(table_dir, "reviews") if brute.decode(r["review_text"]) is not None}
    return readable, {i: brute.mean(stars[i]) for i in sorted(readable) if stars[i]}


def test_beats_the_mean(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.1")
    readable, labels = _labels(data_dir)
    held = set(list(labels)[::5])
    got = {r[0]: r[1:] for r in rows_of(model_jobs.text_rating_model(spark, data_dir, scratch_dir))}
    assert got.keys() == held and all(math.isclose(got[i][0], labels[i]) and 1 <= got[i][1] <= 5 for i in held)
    mean = brute.mean([v for i, v in labels.items() if i not in held])
    error = sum((labels[i] - got[i][1]) ** 2 for i in held)
    assert math.sqrt(error / sum((labels[i] - mean) ** 2 for i in held)) <= 0.95
    unrated = rows_of(spark.read.parquet(f"{scratch_dir}/estimated_stars"))
    assert sorted(r[0] for r in unrated) == sorted(readable - labels.keys())
    assert all(1 <= r[1] <= 5 for r in unrated)


def _tables(spark, texts, ratings):
    rows = [(i, "u", "b", None if t is None else base64.b64encode(t.encode()).decode(), "0") for i, t in texts]
    return spark.createDataFrame(rows, REVIEW_SCHEMA), spark.createDataFrame(ratings, REVIEW_RATING_SCHEMA)


def test_words_decide_and_held_out_ratings_do_not(spark):
    texts = [(f"r{n:03}", "lovely food" if n % 2 else "dreadful food") for n in range(100)] + [("x1", "lovely"), ("x2", ""), ("x3", None)]
    ratings = [(f"r{n:03}", 5 if n % 2 else 1) for n in range(100)]
    held_out, unrated = text_rating_model(*_tables(spark, texts + texts[:1], ratings + ratings[:1]))
    got = {r[0]: r[2] for r in rows_of(held_out)}
    assert len(got) == 20 and all((stars > 4) == (int(i[1:]) % 2 == 1) for i, stars in got.items())
    others = dict(rows_of(unrated))
    assert others.keys() == {"x1", "x2"} and others["x1"] > 4
    changed = [(i, 3 if i in got else s) for i, s in ratings]
    again = {r[0]: r[2] for r in rows_of(text_rating_model(*_tables(spark, texts, changed))[0])}
    assert all(math.isclose(again[i], got[i], abs_tol=1e-6) for i in got)


def test_nothing_to_learn_from(spark):
    held_out, unrated = text_rating_model(*_tables(spark, [("r1", "good"), ("r2", "bad")], [("r1", 4)]))
    assert rows_of(held_out) == [("r1", 4.0, 3.0)] and rows_of(unrated) == [("r2", 3.0)]
    held_out, unrated = text_rating_model(*_tables(spark, [], []))
    assert held_out.count() == unrated.count() == 0
