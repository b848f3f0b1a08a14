"""The Merkle manifest against a plain hash tree."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import jobs, manifest
from reviewlens.llm.tables import table

from tests.llm import rules


@pytest.mark.parametrize("levels", [2, 8])
def test_manifest_of_small_groups(monkeypatch, spark, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "": 2, "Z": 3, "a": 37, "é": 8, "=": 9}
    rows = [(g, i, f"{g}{i}") for g, n in sizes.items() for i in range(n)]
    rows += [("a", None, "no id"), ("a", 5, "same id"), ("a", 5, "same id")]
    df = spark.createDataFrame(rows, "lang string, doc_id long, text string")
    df = df.select("*", *(F.lit(1).alias(c) for c in ("group", "rank", "node", "proof", "id", "at", "key")))
    found = manifest.dataset_manifest(df, manifest.row_digest(F.col("text")), keep=("text", "rank"))
    got = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    expected = rules.manifest([(g, i, rules.row_digest([t])) for g, i, t in rows])
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got), key=repr) == expected
    assert all(r.folded == r.root and r.leaf == rules.row_digest([r.text]) and r.rank == 1 for r in got)


def test_manifest_of_nothing(spark):
    df = spark.createDataFrame([], "doc_id long, lang string")
    assert manifest.dataset_manifest(df, manifest.row_digest(F.col("doc_id"))).count() == 0


def test_values_and_nulls_stay_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None), ("é", "")], "a string, b string")
    got = [r[0] for r in df.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [rules.row_digest(r) for r in df.collect()] and len(set(got)) == 6


def test_altered_rows_do_not_verify(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    docs = {r.doc_id: r for r in table(spark, data_dir, "documents").select(*fields).collect()}
    expected = rules.manifest([(r.lang, i, rules.row_digest(r)) for i, r in docs.items()])
    got = sorted(tuple(r) for r in jobs.dataset_proofs(spark, data_dir).collect())
    for row, (doc, leaf, subroot, root, proof) in zip(got, sorted(expected), strict=True):
        r = docs[doc]
        altered = zlib.crc32(str(doc).encode()) % 7 == 0 and r.n_chars is not None
        folded = rules.row_digest([doc, r.source, r.lang, r.n_chars + 1, r.text]) if altered else leaf
        for left, right in proof:
            folded = rules.sha(left + folded + right)
        assert row == (doc, leaf, subroot, root, rules.sha("".join(a + b for a, b in proof)), folded, not altered)
