"""Run independent Spark actions at the same time.

A report writes several answers that do not depend on each other.  Spark
accepts jobs from several threads of one application and schedules their
tasks side by side, so small writes no longer wait for each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor


def run_all(actions: Sequence[Callable[[], None]], max_parallel: int = 4) -> None:
    """Run every action, at most ``max_parallel`` at once; re-raise the first failure."""
    if not actions:
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()
