"""Listing jobs and listing-review joins against plain-Python statements."""

from __future__ import annotations

from collections import Counter, defaultdict

from reviewlens.plans import listing_jobs

from tests import brute
from tests.helpers import assert_same_rows, rows_of
from tests.tables import load


def test_categories(spark, table_dir):
    listings = load(table_dir, "businesses")
    exploded = [(b["business_id"], c) for b in listings for c in brute.categories(b["categories"])]
    assert_same_rows(rows_of(listing_jobs.explode_categories(spark, table_dir)), exploded)
    counts = Counter(c for _, c in exploded)
    assert_same_rows(rows_of(listing_jobs.category_counts(spark, table_dir)), list(counts.items()))
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    expected = [(i + 1, c, n) for i, (c, n) in enumerate(order)]
    assert rows_of(listing_jobs.top_categories(spark, table_dir)) == expected


def test_city_and_postal(spark, table_dir):
    listings = load(table_dir, "businesses")
    by_city = defaultdict(list)
    for b in listings:
        by_city[brute.missing(b["city"])].append(b["stars"])
    expected = [(c, brute.mean(v)) for c, v in by_city.items()]
    assert_same_rows(rows_of(listing_jobs.avg_stars_by_city(spark, table_dir)), expected)
    by_postal = defaultdict(list)
    for b in listings:
        by_postal[brute.missing(b["postal_code"])].append(b)
    expected = []
    for code, rows in by_postal.items():
        both = [r for r in rows if r["latitude"] is not None and r["longitude"] is not None]
        expected.append((code, brute.mean([r["latitude"] for r in both]), brute.mean([r["longitude"] for r in both])))
    assert_same_rows(rows_of(listing_jobs.postal_centroids(spark, table_dir)), expected)


def test_split_tokens(spark, table_dir):
    listings = load(table_dir, "businesses")
    expected = []
    for b in listings:
        name = b["name"]
        if name is None or (name != "" and set(name) == {" "}):
            continue
        tokens = name.rstrip(" ").split(" ")
        expected.extend((b["business_id"], i, t) for i, t in enumerate(tokens))
    assert_same_rows(rows_of(listing_jobs.split_tokens(spark, table_dir)), expected)


def test_city_variants(spark, table_dir):
    listings = load(table_dir, "businesses")
    spellings = defaultdict(set)
    rows = Counter()
    for b in listings:
        city = b["city"]
        if city is None:
            continue
        norm = city.replace("\u200b", "").strip()
        if norm == "" or norm == "NULL":
            continue
        norm = norm.lower()
        spellings[norm].add(city)
        rows[norm] += 1
    expected = [(n, sorted(v), rows[n]) for n, v in spellings.items() if len(v) >= 2]
    got = [(n, list(v), c) for n, v, c in rows_of(listing_jobs.city_name_variants(spark, table_dir))]
    assert sorted(got) == sorted(expected)


def _cities(listings):
    out = defaultdict(set)
    for b in listings:
        if b["business_id"] is not None:
            out[b["business_id"]].add(brute.missing(b["city"]))
    return out


def test_joins(spark, table_dir):
    listings = load(table_dir, "businesses")
    reviews = load(table_dir, "reviews")
    by_id = defaultdict(list)
    for b in listings:
        by_id[b["business_id"]].append(b)
    joined = [
        (r["business_id"], b["name"], r["review_id"], r["review_date"])
        for r in reviews if r["business_id"] is not None for b in by_id.get(r["business_id"], [])
    ]
    assert_same_rows(rows_of(listing_jobs.business_reviews(spark, table_dir)), joined)
    ordered = sorted(joined, key=lambda t: tuple((v is not None, v or "") for v in (t[2], t[0], t[1], t[3])))
    expected = [(i + 1, *t) for i, t in enumerate(ordered[:20])]
    assert rows_of(listing_jobs.preview_rows(spark, table_dir)) == expected
    known = set(by_id)
    orphans = [(r["review_id"], r["user_id"], r["business_id"]) for r in reviews if r["business_id"] not in known]
    assert_same_rows(rows_of(listing_jobs.orphan_reviews(spark, table_dir)), orphans)
    reviewed = {r["business_id"] for r in reviews}
    assert_same_rows(
        rows_of(listing_jobs.businesses_without_reviews(spark, table_dir)),
        [(b,) for b in known if b not in reviewed],
    )


def test_volumes(spark, table_dir):
    listings = load(table_dir, "businesses")
    reviews = load(table_dir, "reviews")
    cities = _cities(listings)
    volume = Counter()
    for r in reviews:
        for c in cities.get(r["business_id"], ()):
            volume[(c, brute.year(r["review_date"]))] += 1
    assert_same_rows(
        rows_of(listing_jobs.city_review_volume(spark, table_dir)), [(c, y, n) for (c, y), n in volume.items()]
    )
    by_city = Counter()
    for (c, _), n in volume.items():
        by_city[c] += n
    total = sum(1 for r in reviews if r["business_id"] in cities)
    rollup = [("city_year", c, y, n) for (c, y), n in volume.items()]
    rollup += [("city", c, None, n) for c, n in by_city.items()]
    rollup += [("all", None, None, total)]
    assert_same_rows(rows_of(listing_jobs.city_year_rollup(spark, table_dir)), rollup)
    cats = defaultdict(set)
    for b in listings:
        cats[b["business_id"]].update(brute.categories(b["categories"]))
    per_cat = Counter()
    for r in reviews:
        for c in cats.get(r["business_id"], ()):
            per_cat[c] += 1
    assert_same_rows(rows_of(listing_jobs.category_review_volume(spark, table_dir)), list(per_cat.items()))


def test_top_per_city(spark, table_dir):
    listings = load(table_dir, "businesses")
    reviews = load(table_dir, "reviews")
    cities = _cities(listings)
    counts = Counter(r["business_id"] for r in reviews if r["business_id"] in cities)
    per_city = defaultdict(list)
    for b, n in counts.items():
        for c in cities[b]:
            per_city[c].append((b, n))
    expected = []
    for c, items in per_city.items():
        items.sort(key=lambda t: (-t[1], t[0]))
        expected += [(c, i + 1, b, n) for i, (b, n) in enumerate(items[:3])]
    assert_same_rows(rows_of(listing_jobs.top_businesses_per_city(spark, table_dir)), expected)


def test_business_stats_and_mismatch(spark, table_dir):
    listings = load(table_dir, "businesses")
    reviews = load(table_dir, "reviews")
    by_business = defaultdict(list)
    for r in reviews:
        by_business[r["business_id"]].append(r)
    stored = defaultdict(list)
    for b in listings:
        stored[b["business_id"]].append(b["review_count"])
    expected = []
    for b, counts in stored.items():
        present = [c for c in counts if c is not None]
        s = max(present) if present else None
        n = len(by_business.get(b, []))
        if s is None or s != n:
            expected.append((b, s, n, None if s is None else n - s))
    assert_same_rows(rows_of(listing_jobs.review_count_mismatch(spark, table_dir)), expected)
    got = {row[0]: row for row in rows_of(listing_jobs.business_review_stats(spark, table_dir))}
    assert set(got) == set(stored)
    for b in stored:
        rows = by_business.get(b, [])
        secs = [s for s in (brute.seconds(r["review_date"]) for r in rows) if s is not None]
        exp = (
            len(rows),
            len({r["user_id"] for r in rows if r["user_id"] is not None}),
            brute.mean([brute.length(r["review_text"]) for r in rows]),
            brute.iso(min(secs)) if secs else None,
            brute.iso(max(secs)) if secs else None,
        )
        assert_same_rows([got[b][3:]], [exp])
        assert (got[b][1], got[b][2]) in {(x["name"], x["city"]) for x in listings if x["business_id"] == b}
