"""Competitors of listings against all pairs in plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from reviewlens.operators import competition
from reviewlens.plans import listing_jobs
from reviewlens.sources.tables import BUSINESS_SCHEMA

from tests.helpers import assert_same_rows, rows_of
from tests.tables import load


def _metres(a, b):
    rise, turn = (math.sin(math.radians(x - y) / 2) for x, y in zip(a, b))
    part = rise**2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * turn**2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(part, 1)))


def _all_pairs(rows, radius):
    places, categories = defaultdict(set), defaultdict(set)
    for r in rows:
        latitude, longitude = r.get("latitude"), r.get("longitude")
        if None not in (latitude, longitude) and abs(latitude) <= 90 and abs(longitude) <= 180:
            places[r["business_id"]].add((latitude, longitude))
        if r["categories"] not in (None, "NULL"):
            categories[r["business_id"]] |= set(r["categories"].split(", ")) - {""}
    out = []
    for a in places:
        found = []
        for b in places:
            if a != b and categories[a] & categories[b]:
                metres = min(_metres(p, q) for p in places[a] for q in places[b])
                if metres <= radius:
                    found.append((metres, b))
        out.append((a, len(found), *(min(found)[::-1] if found else (None, None))))
    return out


def _frame(spark, rows):
    names = [f.name for f in BUSINESS_SCHEMA.fields]
    return spark.createDataFrame([[r.get(n) for n in names] for r in rows], BUSINESS_SCHEMA)


@pytest.mark.parametrize("crowd", [2_000, 3])
def test_made_up_places(monkeypatch, spark, crowd):
    monkeypatch.setattr(competition, "CELL_GROUPS", crowd)
    rng = random.Random(crowd)
    centres = [(0.0, 0.0), (40.0, 179.999), (40.0, -179.998), (89.9995, 10.0), (90.0, -170.0), (-33.4, 151.2)]
    kinds = ["Bars", "Cafés", "Bars, Cafés", "Cafés, Bars, Bars, ", "NULL", None, "", "bars", "Gyms, Cafés, Bars"]
    rows = []
    for i in range(260):
        latitude, longitude = centres[i % len(centres)]
        if i % 3:
            latitude, longitude = latitude - rng.random() / 60, longitude + rng.uniform(0, 1e-3)
        rows.append({"business_id": f"b{i // 1.1:.0f}", "latitude": latitude, "longitude": longitude, "categories": rng.choice(kinds)})
    rows += [rows[3], {"business_id": "off", "latitude": 91.0, "longitude": 0.0, "categories": "Bars"}, {"business_id": "none", "categories": "Bars"}]
    rows += [{"business_id": f"same{i}", "latitude": -0.0, "longitude": 0.0, "categories": "Bars"} for i in range(40)]
    assert_same_rows(rows_of(competition.local_competition(_frame(spark, rows))), _all_pairs(rows, 1_000), tol=1e-6)
    assert_same_rows(rows_of(competition.local_competition(_frame(spark, rows), 50.0)), _all_pairs(rows, 50), tol=1e-6)


def test_no_listings(spark):
    assert competition.local_competition(_frame(spark, [])).count() == 0


def test_stored_listings(spark, table_dir):
    assert_same_rows(rows_of(listing_jobs.local_competition(spark, table_dir)), _all_pairs(load(table_dir, "businesses"), 1_000), tol=1e-6)
