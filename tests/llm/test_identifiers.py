"""Plain identifiers against their patterns, and disguised ones in made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import identifiers, jobs
from reviewlens.llm.tables import table

from tests.llm import rules


def _found(text):
    return [(identifiers.KINDS[k], text[a:b]) for k, a, b in sorted(identifiers.disguised_identifiers(text))]


def test_plain_identifiers_follow_their_patterns():
    rng = random.Random(6)
    parts = ["a", "b_c", "@", "@", ".", ".", "-", " ", "+", "+1", "4", "55", "255", "256", "0007", "é", "(", ")", "4111111111111111", "d.e", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert [(identifiers.KINDS[k], a, b) for k, a, b in identifiers.plain_identifiers(text)] == rules.plain_identifiers(text)


# All identifiers below are made up for the test.
@pytest.mark.parametrize("kind,written", [
    ("email", "jane.roe [at] example [dot] com"),
    ("email", "jane(at)example.com"),
    ("email", "JANE AT EXAMPLE DOT COM"),
    ("email", "jane dot roe at mail dot example dot org"),
    ("email", "jane.roe at example.com"),
    ("email", "jаnе＠example．com"),
    ("email", "ja​ne@exam­ple.com"),
    ("email", "jane @ example.com"),
    ("email", "juana arroba ejemplo punto es"),
    ("phone", "+1 (509) 555‑6973"),
    ("phone", "+1 (5O9) 555-69l3"),
    ("phone", "plus one five zero nine, five five five, six nine seven three"),
    ("phone", "five zero nine five five five six nine seven three"),
    ("phone", "null eins sieben sechs fünf fünf fünf vier drei zwei"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four one one one, one one one one, one one one one, one one one one"),
    ("ip", "one nine two dot one six eight dot one dot seven"),
    ("ip", "١٩٢.١٦٨.١.٧"),
])
def test_disguised_identifiers(kind, written):
    assert _found(f"é 😀 Write to {written}, or not.") == [(kind, written)]


@pytest.mark.parametrize("text", [
    "Visit us at example.com, or look at the dot com bubble.", "We meet at noon. At ten we leave.", "one two three, four five", "point by point at work",
    "It cost 10l of fuel and 5O of patience", "a @ b and c . d", "vier Uhr punkt neun", "six neuf points", "Room 12 at level 3.4", "", "@", "the dot at the dot end dot",
])
def test_ordinary_text_has_none(text):
    assert _found(text) == []


def test_long_texts_take_no_longer_per_character(spark):
    texts = ["a" * 300_000, "a dot " * 50_000, "one " * 50_000 + "@", "@" * 300_000, "x at " * 50_000, "1" * 300_000, "1." * 100_000]
    found = identifiers.find_identifiers(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r.n for r in found.select(F.count_if(F.size("identifiers") > 0).alias("n")).collect()] == [1]


def test_places_in_all_documents(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text or "" for r in table(spark, data_dir, "documents").collect()}
    for r in jobs.personal_data(spark, data_dir).collect():
        plain = rules.plain_identifiers(texts.pop(r.doc_id))
        places = ",".join(f"{k}:{a}:{b}" for k, a, b in plain)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in plain) for kind in identifiers.KINDS]
        assert r.base_sha256 == rules.sha(places) and set(places.split(",")) <= set(r.spans.split(","))
    assert not texts


def test_odd_rows(spark):
    made_up = "jane at example dot com"
    df = spark.createDataFrame([(None, 1), ("", 2), (made_up, 3), (made_up, 3)], "text string, identifiers int")
    got = [[tuple(s) for s in r.identifiers] for r in identifiers.find_identifiers(df).collect()]
    assert got == [[], [], [("email", 0, 23, True)], [("email", 0, 23, True)]]
    assert identifiers.find_identifiers(df.limit(0)).count() == 0
