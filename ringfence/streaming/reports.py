"""Streaming reports. Late-arriving rows update the aggregate for their event hour or day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ringfence.functions.dates import day_of, truncate_to_hour
from ringfence.functions.measures import MONEY_TOTAL_TYPE, is_answered, sum_money
from ringfence.operators.filters import filter_scope
from ringfence.operators.joins import join_lookup
from ringfence.plans.sales.orders import (
    ordered_at,
    filter_production_orders,
    filter_valid_buyers,
)
from ringfence.rules.sales import REPORT_CHANNEL
from ringfence.rules.scopes import DIALER_REPORT
from ringfence.streaming.job import UpsertJob


class DialerHourly(UpsertJob):
    """Attempts (tentativas), answers (atendidas) and answer rate (tx) per campaign and hour."""

    keys = ("campaign_id", "hour_start")
    schema = "campaign_id int, hour_start timestamp_ntz, tentativas long, atendidas long, tx double"

    def prepare(self, calls: DataFrame) -> DataFrame:
        return filter_scope(calls, DIALER_REPORT, self.as_of).select(
            "call_id",
            "campaign_id",
            day_of("start_agent_date").alias("day"),
            truncate_to_hour("start_agent_date").alias("hour_start"),
            is_answered().cast("int").alias("atendidas"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        calls = _get_rows_for_changed_keys(self, batch_df, "call_id", batch_id)
        hourly_stats = calls.groupBy(*self.keys).agg(
            count("*").alias("tentativas"),
            F.sum("atendidas").alias("atendidas"),
            (100 * F.sum("atendidas") / count("*")).alias("tx"),
        )
        self.table.apply(hourly_stats, batch_id)


class ChannelRevenue(UpsertJob):
    """Valid order count and revenue per business day and channel."""

    inputs = ("purchases",)
    keys = ("data", "channel")
    schema = f"data date, channel string, order_count long, revenue {MONEY_TOTAL_TYPE}"

    def prepare(self, purchases: DataFrame) -> DataFrame:
        return filter_production_orders(purchases.dropna(subset="datahora")).select(
            "compraid",
            "clienteid",
            day_of(ordered_at()).alias("data"),
            day_of(ordered_at()).alias("day"),
            REPORT_CHANNEL("codvendedor").alias("channel"),
            "valortotal",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by buyer to avoid join skew: a reseller's orders would all go to one task.
        buyer_totals = (
            _get_rows_for_changed_keys(self, batch_df, "compraid", batch_id)
            .groupBy(*self.keys, "clienteid")
            .agg(count("*").alias("orders"), F.sum("valortotal").alias("charged"))
        )
        valid_totals = buyer_totals.join(
            filter_valid_buyers(self.static.buyers), "clienteid", "left_semi"
        )
        agg_exprs = F.sum("orders").alias("order_count"), sum_money("charged").alias(
            "revenue"
        )
        self.table.apply(valid_totals.groupBy(*self.keys).agg(*agg_exprs), batch_id)


def _get_rows_for_changed_keys(
    job: UpsertJob, batch_df: DataFrame, id_col: str, batch_id: int
) -> DataFrame:
    """Return all deduplicated rows so far for the report keys that gained a new `id_col` value."""
    ledger = job.ledger(batch_df.schema.toDDL())
    new_df, days = ledger.admit(batch_df, [id_col], batch_id)
    stored_df = ledger.read(days, before=batch_id).drop("batch")
    changed_keys = new_df.select(*job.keys).distinct()
    return new_df.unionByName(
        join_lookup(stored_df, changed_keys, job.keys, "left_semi")
    )
