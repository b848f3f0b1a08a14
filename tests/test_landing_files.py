"""A landing folder read line by line equals the lines it was written from."""

from __future__ import annotations

import os
from collections import defaultdict

from reviewlens.operators import landing
from reviewlens.sources.landing_files import read_landing_folder

from tests.helpers import assert_same_rows, rows_of
from tests.tables import load


def _write_folder(rows, folder):
    files = defaultdict(dict)
    for r in rows:
        files[r["file_name"]][r["line_no"]] = r["line"]
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            for n in range(1, max(lines) + 1):
                out.write(lines.get(n, "") + "\n")


def test_round_trip_with_small_splits(spark, data_root, scratch_dir):
    rows = load(os.path.join(data_root, "odd"), "raw_lines")
    folder = f"{scratch_dir}/landing"
    _write_folder(rows, folder)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        # Small splits put the lines of one file into many tasks.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
        got = read_landing_folder(spark, folder)
        expected = [(r["file_name"], r["line_no"], r["line"]) for r in rows]
        assert_same_rows(rows_of(got), expected)
        counts = rows_of(landing.landing_counts(landing.classify_lines(got)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    table = spark.createDataFrame([tuple(r.values()) for r in rows], "file_name string, line_no long, line string")
    assert_same_rows(counts, rows_of(landing.landing_counts(landing.classify_lines(table))))


def test_header_only_and_crlf_files(spark, scratch_dir):
    folder = f"{scratch_dir}/landing"
    os.makedirs(f"{folder}/reviews")
    with open(f"{folder}/reviews/a.tsv", "w", encoding="utf-8", newline="") as out:
        # A byte-order mark before the header is dropped by the line reader.
        out.write("\ufeffreview_id\tuser_id\tbusiness_id\treview_text\treview_date\r\n")
    with open(f"{folder}/reviews/b.tsv", "w", encoding="utf-8", newline="") as out:
        out.write("review_id\tuser_id\tbusiness_id\treview_text\treview_date\r\n")
        out.write("r1\tu1\tb1\tZm9v\t1\r\n\r\n")
    got = sorted(rows_of(read_landing_folder(spark, folder)))
    assert got == [
        ("reviews/a.tsv", 1, "review_id\tuser_id\tbusiness_id\treview_text\treview_date\r"),
        ("reviews/b.tsv", 1, "review_id\tuser_id\tbusiness_id\treview_text\treview_date\r"),
        ("reviews/b.tsv", 2, "r1\tu1\tb1\tZm9v\t1\r"),
        ("reviews/b.tsv", 3, "\r"),
    ]
    counts = rows_of(landing.row_count_report(read_landing_folder(spark, folder)))
    assert counts == [("reviews", 1)]


def test_load_from_a_landing_folder(spark, data_root, scratch_dir):
    from reviewlens.plans import landing_jobs

    data_dir = os.path.join(data_root, "odd")
    folder = f"{scratch_dir}/landing"
    _write_folder(load(data_dir, "raw_lines"), folder)
    raw = read_landing_folder(spark, folder)
    got = landing.load_landing_batch(spark, raw, f"{scratch_dir}/from-files")
    expected = landing_jobs.load_landing_batch(spark, data_dir, f"{scratch_dir}/from-table")
    assert_same_rows(rows_of(got), rows_of(expected))
    for table in ("businesses", "reviews", "friendships", "quarantine"):
        assert_same_rows(
            rows_of(spark.read.parquet(f"{scratch_dir}/from-files/{table}")),
            rows_of(spark.read.parquet(f"{scratch_dir}/from-table/{table}")),
        )
