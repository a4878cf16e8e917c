"""Backfill month-start snapshots of the call suppression list for audits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, array, col, explode, lit

from ringfence.functions.dates import month_of, month_starts
from ringfence.operators.ranking import rank_recent
from ringfence.plans.history.scores import (
    get_call_history,
    flag_outcomes,
    get_suppressed_keys,
)
from ringfence.rules.outcomes import CALL_SCORE
from ringfence.rules.scopes import CALL_HISTORY
from ringfence.sinks.datasets import publish_partitions
from ringfence.storage import Folder

_COLUMNS = ("run_date", "phone_number", "fail_qtd", "nao_acionar")
_TABLE_SCHEMA = "phone_number string, fail_qtd int, nao_acionar boolean, run_date date"


def compute_historical_call_scores(
    calls: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Compute the suppressed numbers as of each given month start in one pass over the calls.

    The latest calls in a lookback window are a subset of the latest calls in each of its months.
    Each month is therefore reduced first, then exploded to the run dates whose window covers it.
    """
    history = get_call_history(calls, min(run_dates)).filter(
        col("started_at") < lit(max(run_dates))
    )
    flagged = flag_outcomes(history, CALL_SCORE).withColumn(
        "month", month_of("started_at")
    )
    latest_per_month = rank_recent(
        flagged, ["phone_number", "month"], "started_at", "event_id", CALL_SCORE.depth
    )
    covering_run_dates = array(
        *(add_months("month", n + 1) for n in range(CALL_HISTORY.months_back))
    )
    calls_by_run_date = latest_per_month.withColumn(
        "run_date", explode(covering_run_dates)
    ).filter(col("run_date").isin(*run_dates))
    return get_suppressed_keys(
        calls_by_run_date, ["run_date", "phone_number"], CALL_SCORE
    ).select(*_COLUMNS)


def backfill_call_scores(
    calls: DataFrame, first: date, last: date, table_dir: str, *, redo: bool = False
) -> DataFrame:
    """Write a snapshot for each month start from `first` to `last`, partitioned by run_date.

    Existing partitions are skipped so an interrupted run can resume. With `redo` they are
    overwritten instead. Partitions outside the range are untouched. Returns the rows in the range.
    """
    spark = calls.sparkSession
    run_dates = month_starts(first, last)
    if not run_dates:
        raise ValueError(f"no month starts between {first} and {last}")
    existing_partitions = set(Folder(spark, table_dir).names())
    pending_dates = [
        day for day in run_dates if redo or f"run_date={day}" not in existing_partitions
    ]
    if pending_dates:
        publish_partitions(
            compute_historical_call_scores(calls, pending_dates),
            table_dir,
            "run_date",
            pending_dates,
        )
    snapshots = spark.read.schema(_TABLE_SCHEMA).parquet(table_dir)
    return snapshots.filter(col("run_date").between(first, last)).select(*_COLUMNS)
