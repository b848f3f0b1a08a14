"""Model jobs: accuracy law on held-out listings, cluster and topic shapes."""

from __future__ import annotations

import math
import os

from reviewlens.plans import model_jobs

from tests.helpers import rows_of
from tests.tables import load


def test_star_model_beats_the_mean(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    listings = load(data_dir, "businesses")
    stars = {}
    for b in listings:
        if b["stars"] is not None:
            stars.setdefault(b["business_id"], []).append(b["stars"])
    labels = {k: sum(v) / len(v) for k, v in stars.items()}
    ordered = sorted(labels)
    held = set(ordered[::5])
    train_mean = sum(labels[k] for k in ordered if k not in held) / (len(ordered) - len(held))
    got = rows_of(model_jobs.star_rating_model(spark, data_dir))
    assert {r[0] for r in got} == held and len(held) >= 100
    assert all(1.0 <= r[2] <= 5.0 for r in got)
    rmse = math.sqrt(sum((r[2] - labels[r[0]]) ** 2 for r in got) / len(got))
    baseline = math.sqrt(sum((train_mean - labels[k]) ** 2 for k in held) / len(held))
    assert rmse <= 0.9 * baseline


def test_clusters_cover_placed_listings(spark, table_dir):
    listings = load(table_dir, "businesses")
    placed = [b for b in listings if b["latitude"] is not None and b["longitude"] is not None]
    got = rows_of(model_jobs.business_location_clusters(spark, table_dir))
    assert len(got) == 20
    assert sum(r[3] for r in got) == len(placed)


def test_topics_are_mixtures(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = rows_of(model_jobs.review_text_topics(spark, data_dir))
    assert len(got) == len(load(data_dir, "reviews"))
    for _, mixture, dominant in got:
        if mixture is None:
            assert dominant is None
        else:
            assert abs(sum(mixture) - 1.0) < 1e-6 and mixture[dominant] == max(mixture)
