"""A persistent do-not-call table, updated from the call log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ringfence.operators.filters import filter_time_window
from ringfence.operators.joins import diff_snapshots
from ringfence.operators.ranking import latest_per_key
from ringfence.plans.compliance.blacklist import get_blacklisted_phones
from ringfence.plans.events import get_dialed_calls
from ringfence.rules.outcomes import CALL_RECONTACT_RULE
from ringfence.sinks.stored_tables import KeyedTable
from ringfence.storage import materialize

# A batch ID is the date's ordinal followed by a six-digit counter for that day's reruns.
_RUNS_PER_DAY = 10**6


class DoNotCallRegistry:
    """Registry of phones that are blacklisted or whose last answered call was an opt-out."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "phone string, blacklisted boolean, optout_call_id long"
        self._table = KeyedTable(spark, path, schema, keys=["phone"])

    def current_as_of(self) -> date | None:
        """Return the as-of date of the latest batch, or None if there is no batch yet."""
        last_batch_id = self._table.last_batch()
        return (
            None
            if last_batch_id is None
            else date.fromordinal(last_batch_id // _RUNS_PER_DAY)
        )

    def read(self, as_of: date | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the given date."""
        return self._table.read(
            up_to=as_of and (as_of.toordinal() + 1) * _RUNS_PER_DAY - 1
        )

    def changes(self, from_date: date, to_date: date) -> DataFrame:
        """Diff two snapshots, setting each phone's `change` to insert, update, delete or keep."""
        return diff_snapshots(self.read(from_date), self.read(to_date), ["phone"])

    def bring_to(self, as_of: date, calls: DataFrame, blacklist: DataFrame) -> None:
        """Merge the blacklist and all calls before `as_of`. No-op if the registry is past that date.

        The full log is scanned to capture late-arriving opt-outs. Stored opt-outs are retained when
        their calls are no longer in the log. Only inserts, updates and deletes are written, so a
        same-day rerun applies any new changes and otherwise writes nothing.
        """
        previous_as_of = self.current_as_of()
        if previous_as_of is not None and as_of < previous_as_of:
            return
        last_answered = _get_last_answered_calls(
            filter_time_window(calls, "start_agent_date", before=as_of)
        )
        current_snapshot = self.read()
        opt_out_call_id = when(col("spoken"), col("opt_out")).otherwise(
            col("optout_call_id")
        )
        opt_outs = (
            current_snapshot.join(last_answered, "phone", "full")
            .select("phone", opt_out_call_id.alias("optout_call_id"))
            .dropna(subset="optout_call_id")
        )
        blacklisted = (
            get_blacklisted_phones(blacklist)
            .distinct()
            .withColumn("blacklisted", lit(True))
        )
        new_snapshot = blacklisted.join(opt_outs, "phone", "full").fillna(
            {"blacklisted": False}
        )
        changes = materialize(
            diff_snapshots(current_snapshot, new_snapshot, ["phone"]).filter(
                "change != 'keep'"
            )
        )
        if as_of != previous_as_of:
            self._table.apply(changes, batch=as_of.toordinal() * _RUNS_PER_DAY)
        elif not changes.isEmpty():
            self._table.apply(changes)


def _get_last_answered_calls(calls: DataFrame) -> DataFrame:
    """Return each phone's last answered call; `opt_out` holds the call ID if it was an opt-out."""
    opt_out_call_id = when(
        CALL_RECONTACT_RULE.opt_out("disposition_nivel_1"), col("call_id")
    )
    answered_calls = get_dialed_calls(calls).filter("answered")
    return latest_per_key(
        answered_calls, ["phone"], "start_agent_date", "call_id"
    ).select("phone", lit(True).alias("spoken"), opt_out_call_id.alias("opt_out"))
