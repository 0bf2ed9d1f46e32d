import inspect
import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from tests import shop
from tiercast.operators.cells import MIN_CELL_ROWS_SETTING
from tiercast.operators.shards import MIN_SHARD_ROWS_SETTING
from tiercast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with reduced shard and cell sizes, so that small tables exercise the large-table code paths."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        MIN_SHARD_ROWS_SETTING: "1000",
        MIN_CELL_ROWS_SETTING: "400",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, sample_root) -> str:
    return shop.write_tables(tmp_path_factory.mktemp("shop"), sample_root / "sf0.001")


@pytest.fixture(scope="session")
def customers(data_dir) -> pd.DataFrame:
    return shop.read_customers(data_dir)


@dataclass(frozen=True)
class Result:
    """A job's result table and output directory."""

    table: pa.Table
    folder: Path

    def by(self, *key_columns: str) -> pd.DataFrame:
        return (
            self.table.to_pandas()
            .set_index(list(key_columns), verify_integrity=True)
            .sort_index()
        )

    def report(self, name: str):
        return json.loads((self.folder / f"{name}.json").read_text())

    def written(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.folder / name)


class JobRunner:
    """Runs jobs on the shop test dataset, caching results by job and options."""

    def __init__(self, spark, data_dir: str, scratch: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.scratch = scratch
        self._results = {}

    def __call__(self, job, **options) -> Result:
        cache_key = (job, *options.items())
        if cache_key not in self._results:
            output_dir = self.scratch / f"{job.__name__}-{uuid.uuid4().hex}"
            if "output_dir" in inspect.signature(job).parameters:
                options["output_dir"] = str(output_dir)
            self._results[cache_key] = Result(
                job(self.spark, self.data_dir, **options).toArrow(), output_dir
            )
        return self._results[cache_key]

    def ahead(self, jobs: dict) -> None:
        """Run jobs concurrently with their options to warm the cache. A failed job is rerun and reported by its test."""
        with ThreadPoolExecutor(4) as pool:
            for job, options in jobs.items():
                pool.submit(self, job, **options)


@pytest.fixture(scope="session")
def run(spark, data_dir, tmp_path_factory) -> JobRunner:
    return JobRunner(spark, data_dir, tmp_path_factory.mktemp("outputs"))


@pytest.fixture(scope="module", autouse=True)
def run_ahead(request):
    """Run a module's ``JOBS`` concurrently, since small jobs are mostly idle. Skipped if only a few tests are selected."""
    num_selected = sum(item.module is request.module for item in request.session.items)
    if num_selected > 3 and hasattr(request.module, "JOBS"):
        request.getfixturevalue("run").ahead(request.module.JOBS)
