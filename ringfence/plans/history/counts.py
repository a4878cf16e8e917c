"""Recent call counts per phone."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from ringfence.functions import phones
from ringfence.operators.filters import filter_scope
from ringfence.operators.running import (
    UNBOUNDED_FRAME,
    with_window_aggregates,
    highest,
    total,
)
from ringfence.plans.events import get_dialed_calls
from ringfence.rules.scopes import CALL_CAP, LAST_MONTH_CALLS
from ringfence.storage import materialize


def call_counts(calls: DataFrame, as_of: date) -> DataFrame:
    """Count calls subject to the call cap by dialed number and outcome."""
    return (
        filter_scope(calls, CALL_CAP, as_of)
        .groupBy("phone_number", "disposition_nivel_1")
        .agg(count("*").alias("total_calls"))
    )


def get_phones_over_call_limit(calls: DataFrame, as_of: date, limit: int) -> DataFrame:
    """Return canonical phones with over `limit` capped calls, across all formats and outcomes."""
    counts = (
        get_dialed_calls(filter_scope(calls, CALL_CAP, as_of)).groupBy("phone").count()
    )
    return counts.filter(col("count") > limit).select("phone")


def calls_with_phone_context(calls: DataFrame, as_of: date) -> DataFrame:
    """Return last month's calls with per-phone recency rank, call count and latest outcome."""
    # The materialized row ID breaks ties, so even duplicate rows can be split across tasks.
    recent_calls = materialize(
        filter_scope(calls, LAST_MONTH_CALLS, as_of).select(
            phones.last_11_digits("phone_number").alias("telefone"),
            "start_agent_date",
            "call_id",
            "disposition_nivel_1",
            monotonically_increasing_id().alias("serial"),
        )
    )
    aggregates = {
        "rn": total(lit(1)),
        "qtd_call": total(lit(1), UNBOUNDED_FRAME),
        "newest": highest(
            struct("start_agent_date", "call_id", "disposition_nivel_1"),
            UNBOUNDED_FRAME,
        ),
    }
    order_by = ["start_agent_date", "call_id", "serial"]
    ranked = with_window_aggregates(
        recent_calls, ["telefone"], order_by, aggregates, descending=True
    )
    last_outcome = col("newest.disposition_nivel_1").alias("last_tab")
    return ranked.select("telefone", "rn", "call_id", "qtd_call", last_outcome)
