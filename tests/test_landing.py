"""Landing-batch jobs against a plain-Python line parser."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reviewlens.plans import landing_jobs, reports

from tests import brute
from tests.helpers import assert_same_rows, rows_of
from tests.tables import load


def _classified(table_dir):
    return [(r, *brute.classify(r)) for r in load(table_dir, "raw_lines")]


def _typed_business(fields):
    out = []
    for i in range(11):
        v = brute.field(fields, i)
        if i in (6, 7, 8):
            v = float(v) if v is not None and brute.is_decimal(v) else None
        elif i == 9:
            v = int(v) if v is not None and brute.is_int32(v) else None
        out.append(v)
    return tuple(out)


def test_scans(spark, table_dir):
    lines = _classified(table_dir)
    expected = [
        (r["file_name"].split("/", 1)[0], brute.strip_cr(r["line"]))
        for r, _, is_data, _, _ in lines if is_data or (
            r["line_no"] != 1 and not brute.is_blank(r["line"]))
    ]
    assert_same_rows(rows_of(landing_jobs.scan_lines(spark, table_dir)), expected)
    business = [_typed_business(f) for _, d, is_data, f, _ in lines if is_data and d == "businesses"]
    assert_same_rows(rows_of(landing_jobs.scan_tsv(spark, table_dir)), business)
    projected = [tuple(t[i] for i in (0, 3, 6, 7, 8, 9)) for t in business]
    assert_same_rows(rows_of(landing_jobs.project_fields(spark, table_dir)), projected)
    reviews = [tuple(brute.field(f, i) for i in range(5)) for _, d, is_data, f, _ in lines if is_data and d == "reviews"]
    assert_same_rows(rows_of(landing_jobs.scan_csv_typed(spark, table_dir)), reviews)
    edges = [tuple(brute.field(f, i) for i in range(2)) for _, d, is_data, f, _ in lines if is_data and d == "friendship_graph"]
    assert_same_rows(rows_of(landing_jobs.scan_edge_list(spark, table_dir)), edges)
    untyped = [
        tuple(f[i] if i < len(f) and f[i] != "" else None for i in range(11))
        for _, d, is_data, f, _ in lines if is_data and d == "businesses"
    ]
    result = landing_jobs.scan_csv_untyped(spark, table_dir)
    assert result.columns[0] == "business_id" and len(result.columns) == 11
    assert_same_rows(rows_of(result), untyped)


def test_quarantine_and_counts(spark, table_dir, scratch_dir):
    lines = _classified(table_dir)
    bad = [(r["file_name"], r["line_no"], r["line"], reason) for r, _, _, _, reason in lines if reason]
    assert_same_rows(rows_of(landing_jobs.quarantine_bad_lines(spark, table_dir)), bad)
    counts = {name: [0, 0] for name in brute.LAYOUTS}
    data = Counter()
    for r, d, is_data, _, reason in lines:
        if d not in brute.LAYOUTS:
            continue
        counts[d]
        data[d] += 0
        if is_data:
            counts[d][1 if reason else 0] += 1
            data[d] += 1
    expected = [(d, a, b) for d, (a, b) in counts.items()]
    got = landing_jobs.load_landing_batch(spark, table_dir, f"{scratch_dir}/load")
    assert_same_rows(rows_of(got), expected)
    loaded = spark.read.parquet(f"{scratch_dir}/load/businesses")
    assert loaded.count() == counts["businesses"][0]
    quarantine = spark.read.parquet(f"{scratch_dir}/load/quarantine")
    assert_same_rows(rows_of(quarantine), bad)
    report = reports.row_count_report(spark, table_dir, f"{scratch_dir}/report")
    assert_same_rows(rows_of(report), list(data.items()))


def test_validate(spark, table_dir):
    lines = _classified(table_dir)
    headers = {
        "businesses": "\t".join(["business_id", "name", "address", "city", "state", "postal_code",
                                 "latitude", "longitude", "stars", "review_count", "categories"]),
        "reviews": "\t".join(["review_id", "user_id", "business_id", "review_text", "review_date"]),
        "friendship_graph": "src_user_id,dst_user_id",
    }
    per_file = defaultdict(lambda: [False, 0, 0, 0, 0, 0])
    for r, d, is_data, _, reason in lines:
        if d not in brute.LAYOUTS:
            continue
        stats = per_file[r["file_name"]]
        if r["line_no"] == 1:
            stats[0] = brute.strip_cr(r["line"]).removeprefix("\ufeff") == headers[d]
        elif brute.is_blank(r["line"]):
            stats[2] += 1
        if is_data:
            stats[1] += 1
            stats[3] += reason == "short_row"
            stats[4] += reason == "long_row"
            stats[5] += reason == "bad_number"
    expected = [(f, *s) for f, s in per_file.items()]
    assert_same_rows(rows_of(landing_jobs.validate_landing_batch(spark, table_dir)), expected)


def test_typed_load_report(spark, table_dir):
    lines = _classified(table_dir)
    types = {6: "double", 7: "double", 8: "double", 9: "int"}
    names = {
        "businesses": ["business_id", "name", "address", "city", "state", "postal_code",
                       "latitude", "longitude", "stars", "review_count", "categories"],
        "reviews": ["review_id", "user_id", "business_id", "review_text", "review_date"],
        "friendship_graph": ["src_user_id", "dst_user_id"],
    }
    expected = []
    for d, cols in names.items():
        for i, c in enumerate(cols):
            t = types.get(i, "string") if d == "businesses" else "string"
            n = 0
            for _, dd, is_data, f, _ in lines:
                if dd != d or not is_data:
                    continue
                v = brute.field(f, i)
                if v is None:
                    continue
                if t == "double" and not brute.is_decimal(v):
                    continue
                if t == "int" and not brute.is_int32(v):
                    continue
                n += 1
            expected.append((d, i, c, t, True, n))
    assert_same_rows(rows_of(landing_jobs.typed_load_report(spark, table_dir)), expected)


def test_split_rule_on_odd_fields(spark):
    # Made-up lines for the test: quoted separators, doubled quotes, CR, BOM.
    rows = [
        ("businesses/a.tsv", 1, "\ufeffbusiness_id\tname"),
        ("businesses/a.tsv", 2, 'b1\t"a\tb"\t""""\t\tNULL\t"NULL"\t1.5\t-2\t3.5\t12.0\tx\r'),
        ("businesses/a.tsv", 3, "  \r"),
        ("friendship_graph/e.csv", 2, '"1u",u2'),
    ]
    raw = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    from reviewlens.operators import landing

    got = landing.classify_lines(raw).where(F.col("is_data")).select("fields", "reason").collect()
    assert got[0]["fields"] == ["b1", "a\tb", '"', "", "NULL", "NULL", "1.5", "-2", "3.5", "12.0", "x"]
    assert got[0]["reason"] == "bad_number"
    assert got[1]["fields"] == ["1u", "u2"] and got[1]["reason"] is None


def test_counts_cover_every_data_set(spark):
    # Made-up batch with listing files only.
    rows = [("businesses/a.tsv", 1, "business_id"), ("businesses/a.tsv", 2, "b1\tx")]
    raw = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    from reviewlens.operators import landing

    got = sorted(rows_of(landing.landing_counts(landing.classify_lines(raw))))
    assert got == [("businesses", 0, 1), ("friendship_graph", 0, 0), ("reviews", 0, 0)]


def test_fields_with_many_quotes_and_markers(spark):
    from reviewlens.functions import split_fields
    from reviewlens.functions.landing import field_at

    # Made-up lines: a field of 50,000 doubled quotes, and a line holding the
    # split marker character itself.
    long_field = '"' + 'a""' * 50000 + 'b"'
    lines = [("x\t" + long_field + "\ty",), ('p\u0001q\t"r\ts"\tt',)]
    df = spark.createDataFrame(lines, "line string")
    got = df.select(
        F.size(split_fields("line", "\t")).alias("n"),
        field_at(split_fields("line", "\t"), 1).alias("second"),
    ).collect()
    assert got[0]["n"] == 3 and got[0]["second"] == 'a"' * 50000 + "b"
    assert got[1]["n"] == 3 and got[1]["second"] == "r\ts"
