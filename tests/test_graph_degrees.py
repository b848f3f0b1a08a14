"""Degree jobs against plain-Python statements."""

from __future__ import annotations

from collections import Counter

from reviewlens.plans import graph_jobs

from tests import brute
from tests.helpers import assert_same_rows, rows_of
from tests.tables import load


def test_degrees(spark, table_dir):
    edges = load(table_dir, "friendships")
    out = brute.degrees(edges, "src_user_id")
    inn = brute.degrees(edges, "dst_user_id")
    assert_same_rows(rows_of(graph_jobs.out_degrees(spark, table_dir)), list(out.items()))
    assert_same_rows(rows_of(graph_jobs.in_degrees(spark, table_dir)), list(inn.items()))
    means = [("out", sum(out.values()) / len(out)), ("in", sum(inn.values()) / len(inn))]
    assert_same_rows(rows_of(graph_jobs.degree_means(spark, table_dir)), means)
    medians = [("out", brute.median(out.values())), ("in", brute.median(inn.values()))]
    assert_same_rows(rows_of(graph_jobs.degree_medians(spark, table_dir)), medians)
    summary = [
        ("mean_src", means[0][1]), ("mean_dst", means[1][1]),
        ("median_src", medians[0][1]), ("median_dst", medians[1][1]),
    ]
    assert_same_rows(rows_of(graph_jobs.degree_summary(spark, table_dir)), summary)
    top = sorted(out.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert rows_of(graph_jobs.top_out_degree(spark, table_dir)) == [(i + 1, u, d) for i, (u, d) in enumerate(top)]
    top = sorted(inn.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert rows_of(graph_jobs.top_in_degree(spark, table_dir)) == [(i + 1, u, d) for i, (u, d) in enumerate(top)]
    dist = [("out", d, n) for d, n in Counter(out.values()).items()]
    dist += [("in", d, n) for d, n in Counter(inn.values()).items()]
    assert_same_rows(rows_of(graph_jobs.degree_distribution(spark, table_dir)), dist)


def test_mutual_and_reviewers(spark, table_dir):
    edges = load(table_dir, "friendships")
    pairs = {
        (e["src_user_id"], e["dst_user_id"]) for e in edges
        if e["src_user_id"] is not None and e["dst_user_id"] is not None and e["src_user_id"] != e["dst_user_id"]
    }
    mutual = {(min(a, b), max(a, b)) for a, b in pairs if (b, a) in pairs}
    assert_same_rows(rows_of(graph_jobs.mutual_friendships(spark, table_dir)), list(mutual))
    reviews = load(table_dir, "reviews")
    counts = Counter(r["user_id"] for r in reviews if r["user_id"] is not None)
    out = brute.degrees(edges, "src_user_id")
    inn = brute.degrees(edges, "dst_user_id")
    expected = [(u, n, out.get(u, 0), inn.get(u, 0)) for u, n in counts.items()]
    assert_same_rows(rows_of(graph_jobs.reviewer_degrees(spark, table_dir)), expected)
