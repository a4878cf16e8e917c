"""Streaming jobs that track per-phone status so the dialer can suppress a number immediately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, exists, get, size, struct

from ringfence.functions.dates import from_micros, to_micros
from ringfence.operators.filters import filter_scope
from ringfence.plans.events import CALL_CHANNEL, build_contact_events, get_dialed_calls
from ringfence.plans.history.scores import is_suppressed
from ringfence.rules.outcomes import CALL_SCORE
from ringfence.rules.scopes import CALL_CAP, CALL_HISTORY, CALL_LIMIT
from ringfence.streaming.job import UpsertJob
from ringfence.streaming.ranking import running_bottom_n


class LastContact(UpsertJob):
    """Track the latest answered call or chat for each phone. Calls take precedence on ties."""

    inputs = ("calls", "chat_tickets")
    keys = ("phone",)
    schema = "phone string, channel string, event_id long, contact_at timestamp_ntz, outcome string"

    def prepare(self, calls: DataFrame, tickets: DataFrame) -> DataFrame:
        is_call = (col("channel") == CALL_CHANNEL).alias("is_call")
        latest_contact = F.max(
            struct("contact_at", is_call, "event_id", "channel", "outcome")
        )
        conversations = build_contact_events(calls, tickets).filter("answered")
        return (
            conversations.groupBy("phone")
            .agg(latest_contact.alias("last"))
            .select("phone", "last.*")
        )


class CallScore(UpsertJob):
    """Score each phone on its ten most recent calls.

    Those calls are kept in state, so late arrivals are ordered correctly and duplicates are ignored.
    """

    keys = ("phone",)
    schema = (
        "phone string, calls_seen int, last_call_id long, fail_qtd int, nao_acionar boolean, "
        "suppressed boolean"
    )

    def prepare(self, calls: DataFrame) -> DataFrame:
        dialed_calls = get_dialed_calls(filter_scope(calls, CALL_HISTORY, self.as_of))
        # Bitwise NOT reverses the sort order, so the bottom N rows are the most recent calls.
        descending_keys = map(
            bitwise_not, (to_micros("start_agent_date"), col("call_id"))
        )
        flags = (
            rule("disposition_nivel_1")
            for rule in (CALL_SCORE.failure, CALL_SCORE.refusal)
        )
        recent_calls = running_bottom_n(
            dialed_calls, "phone", [*descending_keys, *flags], CALL_SCORE.depth
        )
        return (
            recent_calls.withColumn("score", self._score("after"))
            .filter(col("score") != self._score("before"))
            .select("phone", "score.*")
            .withColumn("suppressed", is_suppressed(CALL_SCORE))
        )

    @staticmethod
    def _score(calls_col: str) -> Column:
        return struct(
            size(calls_col).alias("calls_seen"),
            bitwise_not(get(calls_col, 0)[1]).alias("last_call_id"),
            size(F.filter(calls_col, lambda call: call[2] == 1)).alias("fail_qtd"),
            exists(calls_col, lambda call: call[3] == 1).alias("nao_acionar"),
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the phones whose score changed in a batch, including those no longer suppressed."""
        return self.table.changes(batch_id)


class CallCapAlerts(UpsertJob):
    """Maintain one alert per phone over the call cap, identifying the first call to exceed it.

    State holds each phone's call count and earliest calls, so a late call can move an alert earlier.
    """

    keys = ("phone",)
    schema = "phone string, total_calls long, call_id long, campaign_id int, crossed_at timestamp_ntz"

    def prepare(self, calls: DataFrame) -> DataFrame:
        dialed_calls = get_dialed_calls(filter_scope(calls, CALL_CAP, self.as_of))
        start_micros = to_micros("start_agent_date").alias("started")
        unique_calls = dialed_calls.select(
            "phone", start_micros, "call_id", "campaign_id"
        ).dropDuplicates(["call_id"])
        earliest_calls = running_bottom_n(
            unique_calls, "phone", [*map(col, unique_calls.columns[1:])], CALL_LIMIT + 1
        )
        first_over_cap = get("after", CALL_LIMIT)
        return earliest_calls.filter(col("total") > CALL_LIMIT).select(
            "phone",
            col("total").alias("total_calls"),
            first_over_cap[1].alias("call_id"),
            first_over_cap[2].alias("campaign_id"),
            from_micros(first_over_cap[0]).alias("crossed_at"),
        )
