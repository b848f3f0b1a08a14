"""Run array code over a text column, batch by batch, keeping the other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows worked on at a time, which bounds what a task builds before handing it on.
ROWS = 1000

Work = Callable[[pa.RecordBatch], list]


def add_columns(df: DataFrame, text_col: str | None, added: T.StructType, prepare: Callable[[], Work]) -> DataFrame:
    """``df`` with the columns ``added``, computed from parts of Arrow batches.

    ``prepare`` runs once per task and returns the function that turns a batch
    into one array per added column.  An added column replaces an input column
    of its name.  ``text_col``, if any, reaches the function as a string.
    """
    names = [f.name for f in added.fields]
    kept = [c for c in df.columns if c not in names]
    schema = T.StructType([*(df.schema[c] for c in kept), *added.fields])
    text_kind = dict(df.dtypes)[text_col] if text_col else "string"
    source = df if text_kind == "string" else df.withColumn(text_col, F.col(text_col).cast("string"))
    if text_col in kept and text_kind != "string":
        schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == text_col else f for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *work(batch)], names=[*kept, *names])

    return source.mapInArrow(run, schema)


def lists(values: pa.Array, lengths) -> pa.Array:
    """An array of lists with these lengths over flat ``values``."""
    offsets = pa.array([0, *lengths.cumsum().tolist()], pa.int32())
    return pa.ListArray.from_arrays(offsets, values)
