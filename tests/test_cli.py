"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os

from reviewlens import cli
from reviewlens.plans import review_jobs

from tests.helpers import rows_of


def test_lists_jobs():
    jobs = cli.available_jobs()
    assert {"top_businesses", "review_report", "pagerank", "stream_business_counts"} <= set(jobs)


def test_runs_a_job(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    out = f"{scratch_dir}/top"
    assert cli.main(["top_businesses", data_dir, "--output", out]) == 0
    assert sorted(rows_of(spark.read.parquet(out))) == rows_of(review_jobs.top_businesses(spark, data_dir))


def test_loads_a_landing_folder(spark, scratch_dir):
    folder = f"{scratch_dir}/landing/reviews"
    os.makedirs(folder)
    # Made-up landing file: a header, one good line and one short line.
    with open(f"{folder}/a.tsv", "w", encoding="utf-8") as out:
        out.write("review_id\tuser_id\tbusiness_id\treview_text\treview_date\nr1\tu1\tb1\tZm9v\t1\nr2\tu2\n")
    out_dir = f"{scratch_dir}/counts"
    assert cli.main(["load_landing_folder", f"{scratch_dir}/landing", "--output", out_dir]) == 0
    counts = sorted(rows_of(spark.read.parquet(out_dir)))
    assert counts == [("businesses", 0, 0), ("friendship_graph", 0, 0), ("reviews", 1, 1)]
