"""Friend suggestions against a plain common-neighbour count."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import pytest

from reviewlens.operators.recommendations import friend_recommendations
from reviewlens.session import shared_dir
from reviewlens.sources.tables import FRIENDSHIP_SCHEMA, friendships

from tests.helpers import rows_of
from tests.tables import load


def _expected(pairs, k=5):
    adj = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            adj[a].add(b)
            adj[b].add(a)
    out = []
    for u in adj:
        common = Counter()
        for w in adj[u]:
            for v in adj[w]:
                if v != u and v not in adj[u]:
                    common[v] += 1
        best = sorted(common.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out += [(u, i + 1, v, c) for i, (v, c) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("hubs,min_degree", [(6, None), (3, 2), (1, 0), (0, None)])
def test_stored_graph(spark, table_dir, hubs, min_degree):
    edges = load(table_dir, "friendships")
    pairs = [(e["src_user_id"], e["dst_user_id"]) for e in edges]
    got = rows_of(friend_recommendations(friendships(spark, table_dir), 5, hubs, min_degree))
    assert sorted(got) == _expected(pairs)


def test_made_up_hubs(spark):
    # Made-up graph: two hubs sharing most users, ties broken by id.
    pairs = [("h1", f"x{i}") for i in range(12)] + [("h2", f"x{i}") for i in range(4, 16)]
    pairs += [("x1", "y"), ("y", "x2"), ("x3", "x1"), ("h1", "h2"), ("x5", "x5"), ("x6", None)]
    df = spark.createDataFrame(pairs, FRIENDSHIP_SCHEMA)
    for hubs, min_degree in [(2, 3), (1, 3), (0, None)]:
        got = rows_of(friend_recommendations(df, 5, hubs, min_degree))
        assert sorted(got) == _expected(pairs), (hubs, min_degree)


def test_prefix_positions_across_chunks(spark, monkeypatch):
    from reviewlens.operators import recommendations

    monkeypatch.setattr(recommendations, "_CHUNK", 3)
    wanted = spark.createDataFrame([("a", 1, 7), ("a", 2, 3), ("b", 1, 1)], "u string, subset long, upto long")
    got = sorted(rows_of(recommendations._positions(wanted)))
    expected = sorted([("a", 1, r) for r in range(1, 8)] + [("a", 2, r) for r in range(1, 4)] + [("b", 1, 1)])
    assert got == expected


def test_pairs_of_friends_take_no_disk(spark):
    # Made-up graph: one user between 300 others, so 90,000 pairs.
    pairs = [("middle", f"u{i:03}") for i in range(300)]
    shared_dir(spark)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def stored() -> int:
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = stored()
    got = rows_of(friend_recommendations(spark.createDataFrame(pairs, FRIENDSHIP_SCHEMA), 5, 0))
    assert sorted(got) == _expected(pairs)
    assert stored() - before < 500_000
