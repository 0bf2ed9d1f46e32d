"""Split a stored log into increments by arrival time."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, to_date

from tiercast.sources.files import Journal


def split_into_increments(
    log: DataFrame, parts: int, arrival_col: str = "arrived_at"
) -> list[DataFrame]:
    """Split a log into up to ``parts`` consecutive, similarly sized arrival date ranges that cover each row once.

    Each increment is a simple range filter on arrival time, so its scan can skip the other increments' files.
    """
    quantiles = [part / parts for part in range(parts)]
    start_dates = (
        log.agg(percentile_approx(to_date(arrival_col), quantiles, 100)).first()[0]
        or []
    )
    increments = []
    for cutoff in sorted(set(start_dates))[1:]:
        is_before_cutoff = col(arrival_col) < lit(cutoff).cast(
            log.schema[arrival_col].dataType
        )
        increments.append(log.where(is_before_cutoff))
        log = log.where(~is_before_cutoff)
    return [*increments, log]


def iter_pending_increments(
    log: DataFrame, parts: int, journal: Journal, arrival_col: str = "arrived_at"
) -> Iterator[DataFrame]:
    """Yield the increments not yet committed to the journal, committing each when the caller requests the next.

    A restart therefore replays at most one increment. If the row count of the already committed range has changed,
    the whole log is replayed.
    """
    commit = journal.latest()
    if commit and commit["rows"]:
        is_committed = col(arrival_col) <= lit(commit["until"]).cast(
            log.schema[arrival_col].dataType
        )
        commit, log = (
            (commit, log.where(~is_committed))
            if log.where(is_committed).count() == commit["rows"]
            else (None, log)
        )
    if commit and log.isEmpty():
        return
    total_rows = commit["rows"] if commit else 0
    for increment in split_into_increments(log, parts, arrival_col):
        row_count, high_watermark = increment.agg(
            count("*"), F.max(arrival_col).cast("string")
        ).first()
        yield increment
        total_rows += row_count
        journal.append({"until": high_watermark, "rows": total_rows})
