"""Parsing and checking a landing batch of delimited files.

A landing batch arrives as one row per physical line: ``file_name`` (such as
``reviews/chunk-00000-2.tsv``; its top folder names the data set),
``line_no`` (1-based) and ``line``.  Files under ``businesses/`` and
``reviews/`` are tab-separated, files under ``friendship_graph/`` are
comma-separated, and every file starts with a header line, sometimes behind a
byte-order mark.

Rules shared by every job here:

* line 1 of each file is its header;
* one trailing carriage return is dropped; a line that is then empty or
  white space only is blank;
* fields split at the separator outside double quotes; an enclosed field
  loses its quotes and ``""`` becomes ``"``; an empty field or ``NULL`` is null;
* a data line (neither header nor blank) is rejected as ``short_row`` or
  ``long_row`` when its field count differs from the data set's columns, or
  as ``bad_number`` when a listing's latitude, longitude or stars is present
  but not a decimal number, or its review_count is present but not a 32-bit
  integer.

Everything is line-local, so parsing needs no shuffle; only the per-set and
per-file counts aggregate.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.concurrency import run_all
from reviewlens.functions.landing import field_at, is_decimal_text, is_int32_text, split_fields
from reviewlens.sources.tables import BUSINESS_SCHEMA, FRIENDSHIP_SCHEMA, REVIEW_SCHEMA

# Data set folder -> (separator, declared columns in file order).
LAYOUTS = {
    "businesses": ("\t", [f.name for f in BUSINESS_SCHEMA.fields]),
    "reviews": ("\t", [f.name for f in REVIEW_SCHEMA.fields]),
    "friendship_graph": (",", [f.name for f in FRIENDSHIP_SCHEMA.fields]),
}
# Typed listing fields: position -> Spark type name.
BUSINESS_NUMBERS = {6: "double", 7: "double", 8: "double", 9: "int"}
BYTE_ORDER_MARK = "\ufeff"


def dataset_of(file_name: Column | str) -> Column:
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(col, "/", 1)


def _separator(dataset: Column) -> Column:
    return F.when(dataset == "friendship_graph", F.lit(",")).otherwise(F.lit("\t"))


def _expected_fields(dataset: Column) -> Column:
    expr = None
    for name, (_, columns) in LAYOUTS.items():
        expr = (F.when(dataset == name, F.lit(len(columns))) if expr is None
                else expr.when(dataset == name, F.lit(len(columns))))
    return expr


def _number_ok(value: Column, type_name: str) -> Column:
    check = is_int32_text(value) if type_name == "int" else is_decimal_text(value)
    return value.isNull() | check


def _typed(value: Column, type_name: str) -> Column:
    check = is_int32_text(value) if type_name == "int" else is_decimal_text(value)
    return F.when(check, value.try_cast(type_name))


def classify_lines(raw: DataFrame) -> DataFrame:
    """Every line with its data set, flags, split fields and rejection reason.

    Added columns: ``dataset_name``, ``text`` (one trailing CR dropped),
    ``is_header``, ``is_blank``, ``is_data``, ``fields`` (unquoted fields),
    ``field_count`` and ``reason`` (null for loadable data lines and
    for lines that are not data).
    """
    dataset = dataset_of("file_name")
    text = F.regexp_replace("line", "\r\\z", "")
    lines = raw.select(
        "file_name",
        "line_no",
        "line",
        dataset.alias("dataset_name"),
        text.alias("text"),
    ).withColumns(
        {
            "is_header": F.col("line_no") == 1,
            "is_blank": F.col("text").rlike(r"(?U)^\s*$"),
        }
    )
    lines = lines.withColumn("is_data", ~F.col("is_header") & ~F.col("is_blank"))
    lines = lines.withColumn(
        "fields", F.when(F.col("is_data"), split_fields("text", _separator(F.col("dataset_name"))))
    ).withColumn("field_count", F.size("fields"))
    expected = _expected_fields(F.col("dataset_name"))
    bad_number = F.lit(False)
    for position, type_name in BUSINESS_NUMBERS.items():
        bad_number = bad_number | ~_number_ok(field_at("fields", position), type_name)
    reason = (
        F.when(~F.col("is_data") | expected.isNull(), F.lit(None).cast("string"))
        .when(F.col("field_count") < expected, F.lit("short_row"))
        .when(F.col("field_count") > expected, F.lit("long_row"))
        .when((F.col("dataset_name") == "businesses") & bad_number, F.lit("bad_number"))
    )
    return lines.withColumn("reason", reason)


def _data_lines(raw: DataFrame, dataset: str) -> DataFrame:
    """Classified data lines of one data set; the folder filter reaches the scan."""
    subset = raw.where(F.col("file_name").startswith(f"{dataset}/"))
    return classify_lines(subset).where(F.col("is_data"))


def typed_businesses(fields: Column | str = "fields") -> list[Column]:
    """Typed listing columns from split fields; bad numbers become null."""
    out = []
    for position, field in enumerate(BUSINESS_SCHEMA.fields):
        value = field_at(fields, position)
        if position in BUSINESS_NUMBERS:
            value = _typed(value, BUSINESS_NUMBERS[position])
        out.append(value.alias(field.name))
    return out


def typed_reviews(fields: Column | str = "fields") -> list[Column]:
    """Review columns from split fields; review_date stays text."""
    return [field_at(fields, i).alias(f.name) for i, f in enumerate(REVIEW_SCHEMA.fields)]


def typed_edges(fields: Column | str = "fields") -> list[Column]:
    """Edge columns from split fields."""
    return [field_at(fields, i).alias(f.name) for i, f in enumerate(FRIENDSHIP_SCHEMA.fields)]


def scan_lines(raw: DataFrame) -> DataFrame:
    """Data lines as unparsed text with their data set, headers and blanks dropped."""
    return classify_lines(raw).where(F.col("is_data")).select(
        "dataset_name", F.col("text").alias("value")
    )


def scan_tsv(raw: DataFrame) -> DataFrame:
    """Listing files as typed columns; malformed values become null."""
    return _data_lines(raw, "businesses").select(*typed_businesses())


def scan_csv_typed(raw: DataFrame) -> DataFrame:
    """Review files with the declared review schema; the date stays text."""
    return _data_lines(raw, "reviews").select(*typed_reviews())


def scan_edge_list(raw: DataFrame) -> DataFrame:
    """Friendship files as (src_user_id, dst_user_id)."""
    return _data_lines(raw, "friendship_graph").select(*typed_edges())


def project_fields(raw: DataFrame, positions: tuple[int, ...] = (0, 3, 6, 7, 8, 9)) -> DataFrame:
    """Listing fields picked by position, numbers converted or null."""
    typed = typed_businesses()
    return _data_lines(raw, "businesses").select(*[typed[p] for p in positions])


def header_columns(raw: DataFrame, dataset: str) -> list[str]:
    """Column names from the header of the data set's first file.

    The header is split by the same rule as data lines and only that one
    row reaches the Spark driver, whatever the size of the batch.
    """
    separator = LAYOUTS[dataset][0]
    text = F.regexp_replace(F.regexp_replace("line", "\r\\z", ""), f"^{BYTE_ORDER_MARK}", "")
    names = (
        raw.where(F.col("file_name").startswith(f"{dataset}/") & (F.col("line_no") == 1))
        .orderBy("file_name")
        .limit(1)
        .select(split_fields(text, separator).alias("names"))
        .collect()
    )
    if not names:
        return list(LAYOUTS[dataset][1])
    return list(names[0]["names"])


def scan_csv_untyped(raw: DataFrame, dataset: str = "businesses") -> DataFrame:
    """Files of one data set with header-derived names and every column as text.

    An empty field is null, but the text ``NULL`` stays text and numbers keep
    their written form.
    """
    names = header_columns(raw, dataset)
    lines = _data_lines(raw, dataset)
    return lines.select(
        *[field_at("fields", i, keep_null_text=True).alias(name) for i, name in enumerate(names)]
    )


def landing_counts(classified: DataFrame) -> DataFrame:
    """Loaded and rejected data lines for each of the three data sets.

    A data set without files still gets its row, with zero counts.
    """
    counts = (
        classified.where(F.col("dataset_name").isin(*LAYOUTS))
        .groupBy("dataset_name")
        .agg(
            F.count(F.when(F.col("is_data") & F.col("reason").isNull(), 1)).alias("loaded_rows"),
            F.count(F.when(F.col("is_data") & F.col("reason").isNotNull(), 1)).alias("rejected_rows"),
        )
    )
    names = classified.sparkSession.createDataFrame([(name,) for name in LAYOUTS], "dataset_name string")
    return names.join(counts, "dataset_name", "left").select(
        "dataset_name",
        F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
    )


def quarantine_bad_lines(raw: DataFrame) -> DataFrame:
    """Every rejected data line with its position and reason."""
    return classify_lines(raw).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def row_count_report(raw: DataFrame) -> DataFrame:
    """Data lines per data set (malformed lines included, headers and blanks not)."""
    return (
        classify_lines(raw)
        .where(F.col("dataset_name").isin(*LAYOUTS))
        .groupBy("dataset_name")
        .agg(F.count(F.when(F.col("is_data"), 1)).alias("row_count"))
    )


def validate_landing_batch(raw: DataFrame) -> DataFrame:
    """Per file: header check and counts of data, blank, short, long and bad-number lines."""
    classified = classify_lines(raw).where(F.col("dataset_name").isin(*LAYOUTS))
    expected_header = F.lit(None).cast("string")
    for name, (separator, columns) in LAYOUTS.items():
        expected_header = F.when(
            F.col("dataset_name") == name, F.lit(separator.join(columns))
        ).otherwise(expected_header)
    header_text = F.regexp_replace("text", f"^{BYTE_ORDER_MARK}", "")
    header_ok = F.when(F.col("is_header"), header_text == expected_header)
    return classified.groupBy("file_name").agg(
        F.coalesce(F.max(header_ok), F.lit(False)).alias("header_ok"),
        F.count(F.when(F.col("is_data"), 1)).alias("data_lines"),
        F.count(F.when(~F.col("is_header") & F.col("is_blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("reason") == "short_row", 1)).alias("short_rows"),
        F.count(F.when(F.col("reason") == "long_row", 1)).alias("long_rows"),
        F.count(F.when(F.col("reason") == "bad_number", 1)).alias("bad_number_rows"),
    )


def typed_load_report(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Per declared column: type, nullability and count of values that load.

    A value loads when its field exists, is not null and parses as the
    column's type.  All data lines of a set count, malformed ones included.
    One pass counts every position; the declared columns are joined on as a
    small fixed table.
    """
    classified = classify_lines(raw).where(
        F.col("is_data") & F.col("dataset_name").isin(*LAYOUTS)
    )
    widest = max(len(columns) for _, columns in LAYOUTS.values())
    counts = []
    for position in range(widest):
        value = field_at("fields", position)
        valid = value.isNotNull()
        if position in BUSINESS_NUMBERS:
            parses = is_int32_text(value) if BUSINESS_NUMBERS[position] == "int" else is_decimal_text(value)
            valid = valid & ((F.col("dataset_name") != "businesses") | parses)
        counts.append(F.count(F.when(valid, 1)))
    per_set = classified.groupBy("dataset_name").agg(F.array(*counts).alias("counts"))
    declared = spark.createDataFrame(
        [
            (name, position, column,
             BUSINESS_NUMBERS.get(position, "string") if name == "businesses" else "string")
            for name, (_, columns) in LAYOUTS.items()
            for position, column in enumerate(columns)
        ],
        "dataset_name string, position int, column_name string, data_type string",
    )
    return declared.join(per_set, "dataset_name", "left").select(
        "dataset_name",
        "position",
        "column_name",
        "data_type",
        F.lit(True).alias("nullable"),
        F.coalesce(F.get("counts", F.col("position")), F.lit(0)).cast("long").alias("non_null_count"),
    )


def load_landing_batch(spark: SparkSession, raw: DataFrame, output_dir: str) -> DataFrame:
    """Load a landing batch into typed tables and a quarantine; return the counts.

    The batch is parsed once into a staging table under ``output_dir``; the
    typed ``businesses``, ``reviews`` and ``friendships`` tables and the
    ``quarantine`` table are then appended from it, and the counts are read
    from it.  Every call stages under a name of its own, so further batches can
    be appended to the same output folder.
    """
    staging = f"{output_dir}/_staging/{uuid.uuid4().hex}"
    classified = classify_lines(raw).where(F.col("dataset_name").isin(*LAYOUTS))
    (
        classified.select("dataset_name", "file_name", "line_no", "line", "is_data", "fields", "reason")
        .write.partitionBy("dataset_name")
        .parquet(staging)
    )
    staged = spark.read.parquet(staging)
    append_loaded(staged, output_dir)
    return landing_counts(staged)


def append_loaded(staged: DataFrame, output_dir: str) -> None:
    """Append classified lines to the typed tables and the quarantine."""
    loaded = staged.where(F.col("is_data") & F.col("reason").isNull())
    outputs = [
        (loaded.where(F.col("dataset_name") == "businesses").select(*typed_businesses()), "businesses"),
        (loaded.where(F.col("dataset_name") == "reviews").select(*typed_reviews()), "reviews"),
        (loaded.where(F.col("dataset_name") == "friendship_graph").select(*typed_edges()), "friendships"),
        (staged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"), "quarantine"),
    ]
    # The four appends are independent Spark jobs; they run side by side.
    run_all([
        (lambda df=df, table=table: df.write.mode("append").parquet(f"{output_dir}/{table}"))
        for df, table in outputs
    ])
