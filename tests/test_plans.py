"""Physical plans: no Python per row, pruned scans, top-k without full sorts."""

from __future__ import annotations

import pytest

from reviewlens.plans import graph_jobs, landing_jobs, listing_jobs, review_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


HOT = {
    "user_activity": review_jobs.user_activity,
    "avg_review_length": review_jobs.avg_review_length,
    "business_review_stats": listing_jobs.business_review_stats,
    "city_year_rollup": listing_jobs.city_year_rollup,
    "top_businesses_per_city": listing_jobs.top_businesses_per_city,
    "degree_summary": graph_jobs.degree_summary,
    "scan_tsv": landing_jobs.scan_tsv,
    "quarantine_bad_lines": landing_jobs.quarantine_bad_lines,
}


@pytest.mark.parametrize("name", sorted(HOT))
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(HOT[name](spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_top_k_is_not_a_full_sort(spark, data_root):
    plan = _plan(review_jobs.top_businesses(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(review_jobs.reviews_per_business(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<business_id:string>" in plan


def test_folder_filter_reaches_the_scan(spark, data_root):
    plan = _plan(landing_jobs.scan_edge_list(spark, f"{data_root}/sf0.001"))
    assert "StartsWith(file_name" in plan


def test_reviews_are_aggregated_before_the_listing_join(spark, data_root):
    plan = _plan(listing_jobs.city_review_volume(spark, f"{data_root}/sf0.001"))
    join_at = plan.find("Join")
    assert join_at >= 0 and "partial_count" in plan[join_at:]


def test_bucketed_edges_are_not_shuffled_again(spark):
    from pyspark.sql import functions as F

    from reviewlens.operators.graph_algorithms import _bucketed

    # Made-up edges and per-user values.
    edges = spark.range(2000).select(
        (F.col("id") % 97).cast("string").alias("src"), (F.col("id") % 89).cast("string").alias("dst")
    )
    values = spark.range(97).select(F.col("id").cast("string").alias("src"), F.lit(1.0).alias("x"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        with _bucketed(edges, "src") as table:
            joined = table.join(values, "src")
            joined.count()
            plan = _plan(joined)
            assert "Bucketed: true" in plan
            assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("reviewlens_edges_")]
