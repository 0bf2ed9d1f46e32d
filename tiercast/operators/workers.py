"""Helpers that reduce per-task Python overhead for model fits that run thousands of short tasks."""

import gc
import sys
from functools import cache


@cache
def _freeze_gc(modules: int) -> None:
    gc.collect()
    gc.freeze()


def exclude_loaded_modules_from_gc() -> None:
    """Exclude the worker's imported modules from garbage collection. Call this in a task before reading any rows.

    A reused worker runs garbage collection after every task, and traversing NumPy, pandas and PySpark objects takes
    longer than a short pass itself.
    """
    _freeze_gc(len(sys.modules))
