"""Load a table folder as plain Python rows for the brute-force statements."""

from __future__ import annotations

import functools
import os

import pyarrow.parquet as pq


@functools.lru_cache(maxsize=32)
def load(table_dir: str, name: str) -> tuple:
    table = pq.read_table(os.path.join(table_dir, f"{name}.parquet"))
    return tuple(table.to_pylist())
