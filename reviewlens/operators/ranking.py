"""Rankings: global top-k and skew-safe top-k per group.

Every ranking orders by a count descending and breaks ties by key ascending
(by code point), so results never depend on shuffle order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order: Sequence[Column | str], column: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ``order`` over the whole table.

    A range-partitioned sort puts rows in order across partitions; each row
    takes its partition's offset (counted from one small row per partition)
    plus its place within the partition.  The ordered rows are checkpointed
    before numbering, so a recomputed partition keeps its numbers.  Nothing
    runs in Python and no single task holds the table.
    """
    from reviewlens.session import shared_dir

    shared_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: a proven bound for the broadcast.
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *df.columns, (F.col("_before") + F.col("_id") - F.col("_first")).alias(column)
    )


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, numbered from 1.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by
    a merge of at most ``k`` rows per partition, so no full sort happens.  The
    rank is numbered over those ``k`` rows only.  ``k=None`` ranks everything
    with ``global_positions``, so no single task holds all rows.
    """
    if k is None:
        numbered = global_positions(df, order, rank_col)
        return numbered.select((F.col(rank_col) + 1).cast("int").alias(rank_col), *df.columns)
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 16,
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, ranked 1..k.

    A group may hold a large share of all rows, so the ranking runs in two
    steps: first within (group, salt) where the salt is a hash of
    ``salt_col``, keeping ``k`` rows per slice, then within the group over at
    most ``k * salt_buckets`` survivors.  Any row in a group's top k is in its
    slice's top k, so the result is exact.
    """
    if salt_col is None:
        window = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)
    salt = F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets))
    sliced = Window.partitionBy(*group_cols, "__slice").orderBy(*order)
    survivors = (
        df.withColumn("__slice", salt)
        .withColumn("__slice_rank", F.row_number().over(sliced))
        .filter(F.col("__slice_rank") <= k)
        .drop("__slice", "__slice_rank")
    )
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)
