"""Graph algorithms against plain-Python versions on the stored graphs."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from pathlib import Path

import numpy as np
import pytest

from reviewlens.operators import graph_algorithms
from reviewlens.plans import graph_jobs, review_jobs
from reviewlens.session import shared_dir
from reviewlens.sources.tables import FRIENDSHIP_SCHEMA

from tests.helpers import assert_same_rows, rows_of
from tests.tables import load


def _adjacency(edges):
    adj = defaultdict(set)
    for e in edges:
        a, b = e["src_user_id"], e["dst_user_id"]
        if a is not None and b is not None and a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def _users(edges):
    return {u for e in edges for u in (e["src_user_id"], e["dst_user_id"]) if u is not None}


def test_connected_components(spark, table_dir):
    edges = load(table_dir, "friendships")
    adj = _adjacency(edges)
    label = {}
    for start in sorted(_users(edges)):
        if start in label:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    queue.append(v)
        least = min(seen)
        for u in seen:
            label[u] = least
    assert_same_rows(rows_of(graph_jobs.connected_components(spark, table_dir)), list(label.items()))


def test_pagerank(spark, table_dir):
    edges = load(table_dir, "friendships")
    users = sorted(_users(edges))
    index = {u: i for i, u in enumerate(users)}
    links = {(e["src_user_id"], e["dst_user_id"]) for e in edges
             if e["src_user_id"] is not None and e["dst_user_id"] is not None}
    n, d = len(users), 0.85
    out = Counter(s for s, _ in links)
    src = np.array([index[s] for s, _ in links])
    dst = np.array([index[t] for _, t in links])
    weight = np.array([1.0 / out[s] for s, _ in links])
    dangling = np.array([out[u] == 0 for u in users])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, (1 - d) / n + d * r[dangling].sum() / n)
        np.add.at(nxt, dst, d * r[src] * weight)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    got = dict(rows_of(graph_jobs.pagerank(spark, table_dir)))
    assert set(got) == set(users)
    for u in users:
        assert abs(got[u] - r[index[u]]) <= 1e-6 * r[index[u]]


def test_triangles_and_cores(spark, table_dir):
    edges = load(table_dir, "friendships")
    adj = _adjacency(edges)
    expected = []
    for u, nbrs in adj.items():
        count = sum(1 for v in nbrs for w in nbrs if v < w and w in adj[v])
        expected.append((u, count))
    assert_same_rows(rows_of(graph_jobs.triangle_counts(spark, table_dir)), expected)
    degree = {u: len(v) for u, v in adj.items()}
    core, removed, k = {}, set(), 0
    while len(removed) < len(adj):
        u = min((x for x in adj if x not in removed), key=lambda x: degree[x])
        k = max(k, degree[u])
        core[u] = k
        removed.add(u)
        for v in adj[u]:
            if v not in removed:
                degree[v] -= 1
    assert_same_rows(rows_of(graph_jobs.k_core(spark, table_dir)), list(core.items()))


def test_hops(spark, table_dir):
    edges = load(table_dir, "friendships")
    out = Counter(e["src_user_id"] for e in edges if e["src_user_id"] is not None)
    source = sorted(out.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    nxt = defaultdict(set)
    for e in edges:
        if e["src_user_id"] is not None and e["dst_user_id"] is not None:
            nxt[e["src_user_id"]].add(e["dst_user_id"])
    hops, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for v in nxt[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    assert_same_rows(rows_of(graph_jobs.hops_from_user(spark, table_dir)), list(hops.items()))


def test_friend_co_reviews(spark, table_dir):
    edges = load(table_dir, "friendships")
    reviews = load(table_dir, "reviews")
    sets = defaultdict(set)
    for r in reviews:
        if r["user_id"] is not None and r["business_id"] is not None:
            sets[r["user_id"]].add(r["business_id"])
    pairs = {(e["src_user_id"], e["dst_user_id"]) for e in edges
             if e["src_user_id"] is not None and e["dst_user_id"] is not None
             and e["src_user_id"] != e["dst_user_id"]}
    expected = [(a, b, len(sets[a] & sets[b])) for a, b in pairs if sets[a] & sets[b]]
    assert_same_rows(rows_of(graph_jobs.friend_co_reviews(spark, table_dir)), expected)


def test_label_propagation_is_a_labelling(spark, table_dir):
    edges = load(table_dir, "friendships")
    got = dict(rows_of(graph_jobs.label_propagation_communities(spark, table_dir)))
    assert set(got) == _users(edges)
    assert set(got.values()) <= _users(edges)


def test_sketches(spark, table_dir):
    reviews = load(table_dir, "reviews")
    users = {r["user_id"] for r in reviews if r["user_id"] is not None}
    (est,) = rows_of(review_jobs.approx_distinct_reviewers(spark, table_dir))[0]
    assert abs(est - len(users)) <= 0.1 * len(users)
    per_business = defaultdict(set)
    for r in reviews:
        if r["business_id"] is not None:
            per_business[r["business_id"]].add(r["user_id"])
    got = dict(rows_of(review_jobs.approx_reviewers_per_business(spark, table_dir)))
    assert set(got) == set(per_business)
    for b, us in per_business.items():
        exact = len({u for u in us if u is not None})
        assert abs(got[b] - exact) <= max(0.1 * exact, 2)
    edges = load(table_dir, "friendships")
    for direction, column in (("out", "src_user_id"), ("in", "dst_user_id")):
        degrees = sorted(Counter(e[column] for e in edges if e[column] is not None).values())
        got = dict(rows_of(graph_jobs.approx_degree_medians(spark, table_dir)))[direction]
        n = len(degrees)
        ranks = [i + 1 for i, v in enumerate(degrees) if v == got]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_subset(spark, table_dir):
    first = rows_of(review_jobs.sample_reviews(spark, table_dir, 0.3, 7))
    again = rows_of(review_jobs.sample_reviews(spark, table_dir, 0.3, 7))
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    stored = Counter(repr(tuple(r.values())) for r in load(table_dir, "reviews"))
    taken = Counter(map(repr, first))
    assert all(stored[k] >= v for k, v in taken.items())
    n = sum(stored.values())
    assert abs(len(first) - 0.3 * n) <= 4 * (n * 0.3 * 0.7) ** 0.5


def test_length_quantiles_within_rank_error(spark, table_dir):
    from tests import brute

    reviews = load(table_dir, "reviews")
    lengths = sorted(n for n in (brute.length(r["review_text"]) for r in reviews) if n is not None)
    n = len(lengths)
    got = rows_of(review_jobs.approx_review_length_quantiles(spark, table_dir))
    assert [q for q, _ in got] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for q, estimate in got:
        ranks = [i + 1 for i, v in enumerate(lengths) if v == estimate]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1


def test_components_of_a_long_path(spark):
    # Made-up chain of 300 users plus a separate triangle: the chain's
    # diameter would take 300 rounds of label propagation.
    from reviewlens.operators.graph_algorithms import connected_components
    from reviewlens.sources.tables import FRIENDSHIP_SCHEMA

    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(299)]
    extra = [("t1", "t2"), ("t2", "t3"), ("t3", "t1"), ("solo", "solo"), ("z", None)]
    df = spark.createDataFrame(chain[::-1] + extra, FRIENDSHIP_SCHEMA)
    got = dict(rows_of(connected_components(df)))
    expected = {f"n{i:03d}": "n000" for i in range(300)}
    expected.update({"t1": "t1", "t2": "t1", "t3": "t1", "solo": "solo", "z": "z"})
    assert got == expected


@pytest.mark.parametrize(("algorithm", "options"), [("k_core", {}), ("pagerank", {"damping": 0.2}), ("label_propagation", {})])
def test_files_do_not_grow_with_rounds(spark, algorithm, options):
    # A made-up chain, of which k-core lowers two users a round.
    edges = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(13)], FRIENDSHIP_SCHEMA)

    def kept():
        return {str(p) for pattern in ("*/rdd-*", "reviewlens/*/*") for p in Path(shared_dir(spark)).glob(pattern)}

    before = kept()
    got = dict(rows_of(getattr(graph_algorithms, algorithm)(edges, **options)))
    # The ordered users, their numbers and the last round.
    assert len(kept() - before) == 3
    assert len(got) == 14 and (algorithm != "k_core" or set(got.values()) == {1})
