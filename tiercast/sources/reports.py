"""Write a job run's tables and reports to its output directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiercast.session import new_scratch_path
from tiercast.sources import files


def create_report_table(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame of fit results, such as one row per model. NaN and infinity become null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            files.to_json_compatible(records), to_arrow_schema(struct)
        ),
        struct,
    )


class Reports:
    """Writes a run's outputs under ``output_dir``, which defaults to a new scratch path in the shared directory.

    Outputs are never overwritten, so each run needs its own directory.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            output_dir.rstrip("/") if output_dir else new_scratch_path(spark, job)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps don't recompute it."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files with a header, escaping quotes by doubling them and preserving whitespace."""
        df.write.csv(
            self.path(name),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def json(self, name: str, payload) -> None:
        files.write_json(self.spark, self.path(f"{name}.json"), payload)
