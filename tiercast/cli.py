"""Command-line interface to list or run jobs, score a table or files with a model bundle, and ingest CSV files."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tiercast.config import config_from_dict
from tiercast.jobs import discover_jobs
from tiercast.models.bundle import read_bundle
from tiercast.plans.ingestion import ingest_lines
from tiercast.plans.scoring import (
    DEFAULT_TOP_N,
    score_and_report_lines,
    report_scores,
    score_table,
)
from tiercast.session import build_session
from tiercast.sources.csv_files import read_lines
from tiercast.sources.files import read_json
from tiercast.sources.reports import Reports
from tiercast.validation.checks import GateClosed


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tiercast", description="Customer value analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run a job on a folder of tables")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run.add_argument("--config", help="a JSON file of run settings")
    run.add_argument(
        "--registry", help="the folder that keeps bundles between retraining runs"
    )
    run.add_argument(
        "--source", help="a live folder of Parquet files for a stream to follow"
    )

    score = subparsers.add_parser("score", help="score customers with a bundle")
    score.add_argument(
        "--input", required=True, help="a Parquet table or a folder of CSV files"
    )
    score.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    score.add_argument(
        "--bundle",
        required=True,
        help="a bundle.json file or a Parquet table of bundles",
    )
    score.add_argument(
        "--top",
        type=int,
        default=DEFAULT_TOP_N,
        help="how many of the most valuable customers to list",
    )

    ingest = subparsers.add_parser(
        "ingest", help="validate and load training CSV files"
    )
    ingest.add_argument("--input", required=True, help="a folder of CSV files")

    for subparser in (run, score, ingest):
        subparser.add_argument(
            "--output",
            help="a new folder for the results; by default one in spark.checkpoint.dir",
        )
    return parser


def _run_job(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {"output_dir": reports.folder} if "output_dir" in job_params else {}
    if args.config:
        options["config"] = config_from_dict(read_json(spark, args.config))
    if args.registry:
        options["registry_dir"] = args.registry
    if args.source:
        options["source_dir"] = args.source
    if unsupported := sorted(options.keys() - job_params.keys()):
        raise ValueError(f"{args.job} takes no {', '.join(unsupported)}")
    return reports.table(
        f"result-{datetime.now(UTC):%Y%m%dT%H%M%S}", job(spark, args.data, **options)
    )


def _score(
    spark: SparkSession, args: argparse.Namespace, reports: Reports
) -> DataFrame:
    """Write the scored rows and return the scoring report."""
    bundle = read_bundle(spark, args.bundle)
    if args.format == "csv":
        return score_and_report_lines(
            read_lines(spark, args.input), bundle, reports, args.top
        )
    scored_df = score_table(spark, args.input, args.bundle, reports.folder)
    return report_scores(scored_df, bundle, reports, args.top)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if a validation gate failed or the input was rejected, else 0."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0

    spark = build_session()
    reports = Reports(spark, args.command, args.output)
    try:
        if args.command == "run":
            result = _run_job(spark, args, reports)
        elif args.command == "ingest":
            result = ingest_lines(read_lines(spark, args.input), reports)
        else:
            result = _score(spark, args, reports)
    except (GateClosed, ValueError, FileExistsError, AnalysisException) as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    result.show()
    print(f"outputs are in {reports.folder}")
    return (
        max(row.exit_code for row in result.collect())
        if "exit_code" in result.columns
        else 0
    )
