"""Job discovery and the equivalent DuckDB queries, keyed by job name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from tiercast import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public batch and streaming functions whose required parameters are exactly ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(func).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    func.__module__ == module.name
                    and required == ["spark", "data_dir"]
                    and not name.startswith("_")
                ):
                    jobs[name] = func
    return jobs


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in directory.iterdir()
        if file.is_file()
    }


def load_duckdb_queries() -> dict[str, str]:
    """Load an equivalent DuckDB query over the input tables for each job that can be expressed in SQL.

    A query may reference the tables defined in ``plans/sql/shared``. Its dependencies are prepended as CTEs.
    """
    shared_ctes = _read_sql_files(resources.files(plans) / "sql" / "shared")

    def resolve_ctes(sql: str) -> list[str]:
        referenced = [
            token
            for token in re.findall(r"(?:FROM|JOIN|,)\s+(\w+)", sql)
            if token in shared_ctes
        ]
        return list(
            dict.fromkeys(
                cte
                for name in referenced
                for cte in (*resolve_ctes(shared_ctes[name]), name)
            )
        )

    def prepend_ctes(sql: str) -> str:
        ctes = ",\n".join(
            f"{name} AS (\n{shared_ctes[name]})" for name in resolve_ctes(sql)
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql

    queries = _read_sql_files(resources.files(plans) / "sql") | _read_sql_files(
        resources.files(streaming) / "sql"
    )
    return {name: prepend_ctes(sql) for name, sql in sorted(queries.items())}
