"""Delimited files: readers with declared schemas and lossless writers.

Writers produce a folder of part files, one per partition, so that no single
task or the Spark driver ever holds a whole table.  Options are chosen so that
reading a folder back with the matching reader returns the same rows:
quotes are doubled rather than backslash-escaped, spaces are never trimmed,
null is an empty unquoted field while the empty string is ``""``, the text
``NULL`` stays text, and line breaks inside values are quoted (the reader
parses multi-line records).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTE = '"'
#: Stands for null in files with every field quoted, unless the caller names
#: another marker; a text that equals it would read back as null.
QUOTED_NULL = "\u0000"


def new_null_marker() -> str:
    """A text that no value equals, to stand for null in one set of files."""
    return f"null-{uuid.uuid4().hex}"


def _writer_options(sep: str, quote: str, quote_all: bool, null_value: str | None = None) -> dict[str, str]:
    options = {
        "sep": sep,
        "quote": quote,
        "escape": quote,
        "quoteAll": "true" if quote_all else "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }
    if quote_all:
        # Quoting every field would also quote an empty null; the marker keeps
        # null apart from the empty string.
        options["nullValue"] = QUOTED_NULL if null_value is None else null_value
    return options


def _reader_options(sep: str, quote: str, null_value: str) -> dict[str, str]:
    options = {
        "sep": sep,
        "quote": quote,
        "escape": quote,
        "header": "true",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
        "encoding": "UTF-8",
    }
    options["nullValue"] = null_value
    options["emptyValue"] = ""
    return options


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` to the folder ``path`` as comma-separated part files.

    ``mode="overwrite"`` replaces earlier content of the folder; the default
    refuses to touch a folder that already exists.
    """
    (
        df.write.mode(mode)
        .options(**_writer_options(",", QUOTE, False))
        .option("header", "true" if header else "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with a declared schema."""
    return spark.read.schema(schema).options(**_reader_options(",", QUOTE, new_null_marker())).csv(path)


def effective_separator(sep: str) -> str:
    """A space separator is not usable in these files; comma replaces it."""
    return "," if sep == " " else sep


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    quote: str | None = QUOTE,
    header: bool = True,
    mode: str = "errorifexists",
    null_value: str | None = None,
) -> None:
    """Write ``df`` to the folder ``path`` as ``sep``-separated part files.

    When ``quote`` is given every field is enclosed in it and inner quotes
    are doubled; otherwise only fields that need it are quoted with ``"``.
    ``mode`` is as for ``write_csv``.  Give a ``new_null_marker()`` as
    ``null_value`` here and to ``read_delimited`` to get back any text exactly.
    """
    options = _writer_options(effective_separator(sep), quote or QUOTE, quote is not None, null_value)
    df.write.mode(mode).options(**options).option(
        "header", "true" if header else "false"
    ).csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None,
    sep: str = "\t",
    quote: str | None = QUOTE,
    null_value: str | None = None,
) -> DataFrame:
    """Read delimited part files that start with a header line.

    Every file's header is skipped.  With ``schema`` the columns are typed
    and malformed values become null; without it every column is text named
    after the header.  ``null_value="NULL"`` reads the text ``NULL`` as null.
    """
    if null_value is None:
        # An unquoted empty field is reported as the marker, whatever that is.
        null_value = new_null_marker() if quote is None else QUOTED_NULL
    reader = spark.read.options(**_reader_options(effective_separator(sep), quote or QUOTE, null_value))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
