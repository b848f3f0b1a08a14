"""The comparison of sources against a plain statement of its rules."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import divergence, jobs
from reviewlens.llm.tables import table

from tests.llm import rules


@pytest.mark.parametrize("limits", [(300_000, 2_000_000, 500_000), (5, 20, 8)])
@pytest.mark.parametrize("n", [0, 300])
def test_small_corpus(monkeypatch, spark, limits, n):
    for name, value in zip(("COUNTED_TERMS", "CELLS", "GATHERED_ROWS"), limits):
        monkeypatch.setattr(divergence, name, value)
    rng = random.Random(n)
    words = [f"{a}{b}" for a in "aBcéZ日" for b in ("", "x", "Ý", "yy")] + ["7", "_", " ", "don't"]
    rows = [(" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(30))), rng.choice(["en", "é", None]), rng.choice("abc")) for _ in range(n)]
    rows += [(None, "en", "a"), ("", "none", None), ("alone alone", "one", "a"), ("long " * 5000, "en", "")] if n else []
    df = spark.createDataFrame(rows, "text string, lang string, source string").select("*", *(F.lit(1).alias(c) for c in ("n", "term", "total", "terms")))
    # Tasks that stay apart show whether terms and sources are dealt alike.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = divergence.divergence_report(df, min_docs=3, k=4).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == rules.divergence(rows, 3, 4)


def test_skyband_keeps_what_few_dominate():
    rng = np.random.default_rng(1)
    for size in (0, 1, 700):
        n, lang_n, order = rng.integers(1, 30, size), rng.integers(1, 40, size), rng.permutation(size)
        better = (n >= n[:, None]) & (lang_n <= lang_n[:, None]) & (order < order[:, None])
        for k in (1, 5):
            kept = divergence.skyband(n, lang_n, order, k)
            assert len(kept) == len(set(kept)) and set(np.flatnonzero(better.sum(1) < k)) <= set(kept)
            assert len(kept) < size / 2 or size < 2


def test_shares_are_exact_beyond_64_bits(spark):
    counts = [(0, 5, 1), (10**13, 10**13, 10**8), (123456789012, 98765432109876, 54321)]
    df = spark.createDataFrame(counts, "n long, total long, terms long")
    expected = [1 + 10**9 * (n + 1) // (total + terms) for n, total, terms in counts]
    assert [r[0] for r in df.select(divergence._share(F.col("n"), F.col("total"), F.col("terms"))).collect()] == expected
    assert [int(divergence._shares(np.array([n]), np.array([t]), v)[0]) for n, t, v in counts] == expected


def test_report_of_all_documents(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in table(spark, data_dir, "documents").select("text", "lang", "source").collect()]
    assert {tuple(r) for r in jobs.source_divergence(spark, data_dir).collect()} == rules.divergence(rows, 3, 200)
