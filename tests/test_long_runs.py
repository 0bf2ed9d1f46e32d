"""Tests for state retained on the driver during long runs."""

import time

from tests.large_tables import make_nonlinear_training_set
from tiercast.operators.prepared import Prepared


def test_serialized_tasks_exclude_jobs_from_previous_updates(spark):
    def measure_task_bytes(prepared_data: Prepared) -> int:
        serializer = (
            spark._jvm.org.apache.spark.SparkEnv.get().closureSerializer().newInstance()
        )
        return serializer.serialize(
            prepared_data._pieces._jrdd.rdd(), spark._jvm.scala.reflect.ClassTag.Any()
        ).limit()

    jobs = [bytes(200_000)]
    with Prepared(
        make_nonlinear_training_set(spark).shards, 2, jobs, lambda job, block: 0
    ) as prepared_data:
        initial_bytes = measure_task_bytes(prepared_data)
        for _ in range(5):
            prepared_data.update(jobs, lambda job, state: state + len(job))
        assert measure_task_bytes(prepared_data) - initial_bytes < 50_000
        assert prepared_data.total(["job"], lambda _, state: state, 8) == [
            2 * 5 * 200_000
        ]
