"""Tests for per-task memory limits in nearest-neighbour search."""

from tiercast.operators import parcels
from tiercast.operators.neighbours import nearest_neighbours


def test_queries_per_task_decrease_as_neighbour_count_increases(spark, monkeypatch):
    original_search = parcels._ask_at_home

    def search_with_query_limit(queries, candidates, **kwargs):
        if sum(queries["rows"].to_pylist()) > 200:
            raise MemoryError("too many queries in one task")
        return original_search(queries, candidates, **kwargs)

    monkeypatch.setattr(parcels, "_ask_at_home", search_with_query_limit)
    monkeypatch.setattr(parcels, "NEIGHBOURS_AT_ONCE", 1000)
    points_df = spark.range(0, 400, 1, 20).selectExpr(
        "0 AS space", "id", "array(double(id)) AS point", "0D AS value"
    )
    neighbours_by_id = dict(
        nearest_neighbours(points_df, points_df, 21)
        .select("id", "neighbours.id")
        .collect()
    )
    assert len(neighbours_by_id) == 400 and all(
        sorted(neighbours_by_id[i]) == list(range(i - 10, i + 11))
        for i in range(10, 390)
    )
