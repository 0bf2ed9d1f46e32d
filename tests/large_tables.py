"""Small synthetic tables that exercise the large-table code paths, and a helper to track the Spark jobs they trigger."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from tiercast.config import CleaningConfig
from tiercast.features.training_set import TrainingSet
from tiercast.operators.shards import MAX_SHARD_ROWS, MAX_SHARD_ROWS_SETTING
from tiercast.schema import KEY


def make_nonlinear_training_set(
    spark: SparkSession, shard_rows: int = MAX_SHARD_ROWS
) -> TrainingSet:
    rng = np.random.default_rng(2)
    pdf = (
        pd.DataFrame(rng.integers(1, 40, (1500, 2)) * 1.0, columns=["a", "b"])
        .rename_axis(KEY)
        .reset_index()
    )
    pdf["flag"] = np.where(rng.random(len(pdf)) < 0.1, "yes", "no")
    pdf["y"] = (
        pdf["a"]
        + 3 * np.sin(pdf["b"] / 4)
        + 9 * (pdf["flag"] == "yes")
        + rng.normal(size=len(pdf))
    )
    cleaning_config = CleaningConfig(
        ("a", "b"), loyalty_levels=(), categories=(("flag", (("no", 0), ("yes", 1))),)
    )
    spark.conf.set(MAX_SHARD_ROWS_SETTING, str(shard_rows))
    try:
        return TrainingSet(spark.createDataFrame(pdf), "y", cleaning_config)
    finally:
        spark.conf.unset(MAX_SHARD_ROWS_SETTING)


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
