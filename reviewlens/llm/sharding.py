"""Deal rows into shards of exactly equal size in uniformly random order.

How many rows each input partition sends to each place is drawn first, from the
distribution that a shuffle of the whole table would give.  Every partition
then mixes its own rows, sends out just those numbers, and the receivers mix
again.  Sizes are therefore exact and known before any row moves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that are put in order together; a shard consists of such blocks.
BLOCK_ROWS = 50_000
#: numpy draws from fewer rows than this; more are halved until it can.
_NUMPY_ROWS = 10**9


def _draw(rng: np.random.Generator, sizes: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` rows drawn without replacement come from each part."""
    total = int(sizes.sum())
    if total < _NUMPY_ROWS:
        return rng.multivariate_hypergeometric(sizes, n, method="marginals")
    if len(sizes) == 1:
        return np.array([n], np.int64)
    middle = len(sizes) // 2
    first = _draw_one(rng, int(sizes[:middle].sum()), total, n)
    return np.concatenate([_draw(rng, sizes[:middle], first), _draw(rng, sizes[middle:], n - first)])


def _draw_one(rng: np.random.Generator, size: int, total: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``total`` without replacement are among ``size`` of them.

    The hypergeometric chances of neighbouring counts have a simple ratio, so
    adding up its logarithm gives all chances.  Counts farther than 12
    deviations from the mean are beyond what a double can tell from 0.
    """
    mean = n * size / total
    reach = 30 + int(12 * (mean * (1 - size / total) * (total - n) / max(1, total - 1)) ** 0.5)
    low, high = max(0, n - (total - size), int(mean) - reach), min(size, n, int(mean) + reach)
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log((size - x) / (x + 1) * ((n - x) / (total - size - n + x + 1)))
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    upto = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(upto, rng.random() * upto[-1], side="right"))


def sent_rows(before: np.ndarray, blocks: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """Rows that one partition sends to each block.

    ``before`` has the number of rows ahead of each partition, and the total.
    The partitions are halved again and again, and each half's share of every
    block is drawn from a generator that all tasks seed alike.  So each task
    finds its own row of the matrix, and columns still add up to the blocks.
    """
    low, high, left = 0, len(before) - 1, blocks
    while high - low > 1:
        middle = (low + high) // 2
        first = _draw(np.random.default_rng([seed, low, high]), left, int(before[middle] - before[low]))
        low, high, left = (low, middle, first) if partition < middle else (middle, high, left - first)
    return left


def shuffle_into_shards(docs: DataFrame, shards: int = 24, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``shard`` and ``slot``: a uniformly random place for every row.

    Shard sizes differ by one row at most, and slots count from 0 without gaps.
    Nulls and repeated rows are rows like any other; an empty table gives an
    empty one.  Existing columns ``shard`` and ``slot`` are replaced.

    ``docs`` must have the same partitions whenever it is computed, as a stored
    or checkpointed table does; a task that meets another number of rows than
    was counted fails.  The same table, partitions and seed give the same places.
    """
    docs = docs.drop("shard", "slot")
    counts = {r.part: r.n for r in docs.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before = np.r_[0, np.cumsum([counts.get(i, 0) for i in range(max(counts, default=0) + 1)])]
    total = int(before[-1])
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    parts = [max(1, -(-size // block_rows)) for size in sizes]
    blocks = np.array([size // n + (b < size % n) for size, n in zip(sizes, parts) for b in range(n)])
    shard_of = np.repeat(np.arange(shards), parts)
    slots_before = np.concatenate([np.r_[0, np.cumsum(b)[:-1]] for b in np.split(blocks, np.cumsum(parts)[:-1])])
    # Longer than any column of the input, so never one of them.
    block_col, from_col, order_col = (name.ljust(1 + max(map(len, docs.columns), default=0), "_") for name in ("block", "from", "order"))
    placed = ["shard", block_col, from_col, order_col]
    kinds = (T.IntegerType(), T.IntegerType(), T.LongType(), T.LongType())

    def run(batches):
        partition = TaskContext.get().partitionId()
        left = sent_rows(before, blocks, partition, seed) if partition < len(before) - 1 else np.zeros(len(blocks), np.int64)
        rng = np.random.default_rng([seed, partition])
        for batch in batches:
            if batch.num_rows > left.sum():
                raise RuntimeError("the input's partitions changed between counting and dealing; checkpoint it first")
            share = _draw(rng, left, batch.num_rows)
            left = left - share
            block = rng.permutation(np.repeat(np.arange(len(blocks)), share))
            order = rng.integers(0, 1 << 62, batch.num_rows)
            made = [pa.array(shard_of[block], pa.int32()), pa.array(block, pa.int32()), pa.array(slots_before[block]), pa.array(order)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *placed])
        if left.sum():
            raise RuntimeError("the input's partitions changed between counting and dealing; checkpoint it first")

    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, k) for n, k in zip(placed, kinds))])
    place = F.row_number().over(Window.partitionBy(block_col).orderBy(order_col))
    return docs.mapInArrow(run, schema).withColumn("slot", F.col(from_col) + place - 1).drop(block_col, from_col, order_col)
