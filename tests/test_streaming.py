"""Streams stopped and restarted from their checkpoints equal the batch answers."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import graph_jobs, landing_jobs, review_jobs, stream_jobs
from reviewlens.sources.tables import REVIEW_SCHEMA, friendships, raw_lines, reviews
from reviewlens.streaming import landing as landing_stream
from reviewlens.streaming import reviews as review_stream
from reviewlens.streaming.sinks import read_written

from tests.helpers import assert_same_rows, rows_of


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files and move them to per-arrival folders."""
    staging = f"{folder}/all"
    df.repartition(parts).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return staging, files


def _arrive(staging, files, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for name in files[:upto]:
        target = os.path.join(landing, name)
        if not os.path.exists(target):
            shutil.copy(os.path.join(staging, name), target)


CASES = [
    ("per_year", review_stream.run_reviews_per_year, review_stream.read_reviews_per_year, review_jobs.reviews_per_year, "reviews"),
    ("business", review_stream.run_business_counts, review_stream.read_business_counts, review_jobs.reviews_per_business, "reviews"),
    ("distinct", review_stream.run_distinct_reviewers, review_stream.read_distinct_reviewers, review_jobs.distinct_reviewer_count, "reviews"),
    ("first_last", review_stream.run_first_last, review_stream.read_first_last, review_jobs.first_last_review, "reviews"),
    ("ingest", review_stream.run_incremental_ingest, review_stream.read_ingested, review_jobs.distinct_review_rows, "reviews"),
    ("out_degrees", review_stream.run_out_degrees, review_stream.read_out_degrees, graph_jobs.out_degrees, "friendships"),
]


@pytest.mark.parametrize("name,run,read,batch,table", CASES, ids=[c[0] for c in CASES])
def test_restart_matches_batch(spark, data_root, scratch_dir, name, run, read, batch, table):
    data_dir = os.path.join(data_root, "odd")
    source = reviews(spark, data_dir) if table == "reviews" else friendships(spark, data_dir)
    staging, files = _split(source, scratch_dir, 4)
    landing, sink, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"
    make = review_stream.review_stream if table == "reviews" else review_stream.edge_stream
    _arrive(staging, files, landing, 2)
    run(make(spark, landing, None, 1), sink, checkpoint)
    _arrive(staging, files, landing, 4)
    run(make(spark, landing, None, 1), sink, checkpoint)
    run(make(spark, landing, None, 1), sink, checkpoint)
    assert_same_rows(rows_of(read(spark, sink)), rows_of(batch(spark, data_dir)))


def test_ingest_drops_repeats_across_batches(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    source = reviews(spark, data_dir)
    # The same rows arrive twice, in different files and batches.
    doubled = source.unionByName(source)
    staging, files = _split(doubled, scratch_dir, 6)
    landing, sink, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"
    _arrive(staging, files, landing, 6)
    review_stream.run_incremental_ingest(review_stream.review_stream(spark, landing, None, 1), sink, checkpoint)
    assert_same_rows(rows_of(review_stream.read_ingested(spark, sink)), rows_of(source.distinct()))


def test_daily_windows(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    source = reviews(spark, data_dir)
    staging, files = _split(source, scratch_dir, 3)
    landing, sink, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"
    _arrive(staging, files, landing, 1)
    review_stream.run_daily_windows(review_stream.review_stream(spark, landing, None, 1), sink, checkpoint)
    _arrive(staging, files, landing, 3)
    review_stream.run_daily_windows(review_stream.review_stream(spark, landing, None, 1), sink, checkpoint)
    times = review_jobs.review_timestamps(spark, data_dir).where(F.col("review_ts").isNotNull())
    day = F.date_trunc("DAY", F.col("review_ts"))
    expected = times.groupBy(day.alias("s")).agg(F.count(F.lit(1)).alias("n")).select(
        "s", F.timestamp_add("DAY", F.lit(1), F.col("s")), "n"
    )
    assert_same_rows(rows_of(review_stream.read_daily_windows(spark, sink)), rows_of(expected))


def test_landing_stream_counts(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    staging, files = _split(raw_lines(spark, data_dir), scratch_dir, 3)
    landing, out, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    _arrive(staging, files, landing, 2)
    landing_stream.run_landing_load(landing_stream.line_stream(spark, landing, None, 1), out, checkpoint)
    _arrive(staging, files, landing, 3)
    landing_stream.run_landing_load(landing_stream.line_stream(spark, landing, None, 1), out, checkpoint)
    expected = landing_jobs.load_landing_batch(spark, data_dir, f"{scratch_dir}/batch")
    assert_same_rows(rows_of(landing_stream.read_landing_counts(spark, out)), rows_of(expected))
    quarantine = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert_same_rows(rows_of(quarantine), rows_of(landing_jobs.quarantine_bad_lines(spark, data_dir)))


def test_continuous_run_picks_up_new_files(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    staging, files = _split(reviews(spark, data_dir), scratch_dir, 3)
    landing, sink, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"
    _arrive(staging, files, landing, 1)
    query = review_stream.run_business_counts(review_stream.review_stream(spark, landing, None), sink, checkpoint,
                                              every="1 second")
    try:
        query.processAllAvailable()
        _arrive(staging, files, landing, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(rows_of(review_stream.read_business_counts(spark, sink)),
                     rows_of(review_jobs.reviews_per_business(spark, data_dir)))


def test_compacted_sink_reads_the_same(spark, data_root, scratch_dir):
    from reviewlens.streaming.sinks import compact

    data_dir = os.path.join(data_root, "odd")
    staging, files = _split(reviews(spark, data_dir), scratch_dir, 4)
    landing, sink, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"
    _arrive(staging, files, landing, 2)
    review_stream.run_business_counts(review_stream.review_stream(spark, landing, None, 1), sink, checkpoint)
    assert compact(spark, sink, ["business_id"], "business_id string, review_count long") >= 0
    _arrive(staging, files, landing, 4)
    review_stream.run_business_counts(review_stream.review_stream(spark, landing, None, 1), sink, checkpoint)
    assert_same_rows(rows_of(review_stream.read_business_counts(spark, sink)),
                     rows_of(review_jobs.reviews_per_business(spark, data_dir)))


@pytest.mark.parametrize("as_folder", [False, True])
def test_jobs_read_tables_of_either_form(spark, data_root, scratch_dir, as_folder):
    data_dir = os.path.join(data_root, "odd")
    if as_folder:
        for name, read in (("reviews", reviews), ("friendships", friendships), ("raw_lines", raw_lines)):
            read(spark, data_dir).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    source = scratch_dir if as_folder else data_dir
    for stream, batch in (
        (stream_jobs.stream_business_counts, review_jobs.reviews_per_business),
        (stream_jobs.incremental_review_ingest, review_jobs.distinct_review_rows),
        (stream_jobs.stream_out_degrees, graph_jobs.out_degrees),
        (stream_jobs.stream_landing_load, landing_jobs.load_landing_batch),
    ):
        assert_same_rows(rows_of(stream(spark, source)), rows_of(batch(spark, data_dir)))


def test_rows_behind_the_watermark_are_dropped(spark, scratch_dir):
    day = 86400
    landing, sink, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"

    def arrive(*days):
        rows = [(f"r{d}", "u", "b", None, str(d * day + 5)) for d in days]
        spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        review_stream.run_windows_with_watermark(review_stream.review_stream(spark, landing), sink, checkpoint)

    arrive(100, 100, 110)
    arrive(100, 120)  # day 100 is final by now
    arrive(130)
    got = [(r.window_start.toordinal() - 719163, r.review_count) for r in review_stream.read_finalized_windows(spark, sink).collect()]
    assert sorted(got) == [(100, 2), (110, 1), (120, 1)]


def test_unreadable_results_are_an_error(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/sink")
    with open(f"{scratch_dir}/sink/part-0.parquet", "w") as broken:
        broken.write("not a table")
    assert read_written(spark, f"{scratch_dir}/nothing") is None
    with pytest.raises(Exception):
        read_written(spark, f"{scratch_dir}/sink").collect()
