"""Tests for the fixed overhead of a pass over the data."""

import gc

from tests.large_tables import make_nonlinear_training_set
from tiercast.operators.prepared import Prepared


def test_passes_exclude_imported_modules_from_gc_between_tasks(spark):
    def is_mostly_unfrozen(*_) -> int:
        return int(gc.get_freeze_count() < len(gc.get_objects()))

    shards = make_nonlinear_training_set(spark, shard_rows=400).shards
    assert shards.total(["job"], is_mostly_unfrozen) == [0]
    with Prepared(shards, 4, ["job"], lambda _, block: len(block)) as prepared:
        assert prepared.total(["job"], is_mostly_unfrozen, 8) == [0]
