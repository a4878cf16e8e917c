"""Tests for cooldowns, the do-not-call registry and the call score backfill."""

from datetime import date, datetime

from pyspark.sql.functions import array

from ringfence.plans.compliance.cooldowns import cooldown_violations
from ringfence.plans.compliance.registry import DoNotCallRegistry
from ringfence.plans.history import queries, status
from ringfence.plans.history.backfill import backfill_call_scores
from ringfence.rules.outcomes import CALL_SCORE
from ringfence.rules.scopes import RUN_DATE
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    PHONE,
    time_from_noon,
    make_call,
    mobile,
    table,
    make_ticket,
)


def test_seven_day_cooldown_expires_on_eighth_day(spark):
    calls = [
        make_call(mobile(1), datetime(2026, 5, 25), "Ligacao caiu", wrap=5),
        make_call(mobile(2), datetime(2026, 5, 24, 23, 59), "Ligacao caiu", wrap=5),
        make_call(mobile(3), datetime(2026, 6, 1), "Agendado", wrap=5),
        make_call(f"55{mobile(3)}", datetime(2026, 1, 1), "Agendado", wrap=5),
    ]
    tickets_df = table(spark, "chat_tickets", [make_ticket(mobile(4), tag="engano")])
    assert_same_rows(
        status.contact_cooldowns(
            table(spark, "calls", calls), tickets_df, RUN_DATE
        ).collect(),
        [
            (mobile(1), False, True, False, date(2026, 6, 2)),
            (mobile(2), True, True, True, date(2026, 6, 1)),
            (mobile(3), False, True, False, date(2026, 6, 2)),
            (mobile(4), True, False, False, None),
        ],
    )


def test_cooldown_violation_requires_strictly_earlier_answered_call(spark):
    calls = [
        make_call(outcome="Sem interesse", wrap=5),
        make_call(outcome="Ligacao caiu", wrap=5),
        make_call(start=time_from_noon(days=7)),
        make_call(start=time_from_noon(days=8), outcome="Numero errado", wrap=5),
        make_call(start=time_from_noon(days=300)),
    ]
    assert_same_rows(
        cooldown_violations(table(spark, "calls", calls)).collect(),
        [(3, PHONE, 2, 7, 7, "too_soon"), (5, PHONE, 4, 292, 0, "opt_out")],
    )


def test_call_score_list_matches_wide_history(spark, data_dir):
    tags = array(*(f"tag{n}" for n in range(1, 11)))
    failure_count = CALL_SCORE.failure.count_in(tags)
    has_refusal = CALL_SCORE.refusal.count_in(tags) > 0
    wide_df = queries.call_history_wide(spark, data_dir).filter(
        has_refusal | (failure_count >= 7)
    )
    score_rows = queries.call_score_list(spark, data_dir).collect()
    assert_same_rows(
        score_rows,
        wide_df.select(
            "phone_number", failure_count, has_refusal, "data_tag1"
        ).collect(),
    )
    end_times = [row.data_tag1 or datetime.max for row in score_rows]
    assert end_times == sorted(end_times, reverse=True)


def test_registry_handles_inserts_updates_deletes_and_late_arriving_calls(
    spark, tmp_path
):
    def make_answered_call(call_id, number, month, day, outcome):
        return make_call(
            mobile(number), datetime(2026, month, day), outcome, wrap=5, call_id=call_id
        )

    initial_calls = [
        make_answered_call(n, n, 1, 5, "Sem interesse") for n in (1, 2, 3, 4)
    ]
    new_calls = [
        make_answered_call(12, 2, 5, 5, "Agendado"),
        make_answered_call(13, 3, 5, 5, "Desconhece"),
        make_answered_call(14, 4, 5, 5, "Agendado"),
        make_answered_call(15, 5, 4, 20, "Sem interesse"),
        make_answered_call(16, 6, 6, 1, "Sem interesse"),
    ]
    blacklist_df = table(spark, "blacklist", [{"telefone": mobile(4)}])
    may = date(2026, 5, 1)
    DoNotCallRegistry(spark, str(tmp_path)).bring_to(
        may, table(spark, "calls", initial_calls), blacklist_df
    )

    registry = DoNotCallRegistry(spark, str(tmp_path))
    for _ in range(2):
        registry.bring_to(RUN_DATE, table(spark, "calls", new_calls), blacklist_df)
    assert registry.current_as_of() == RUN_DATE
    assert_same_rows(
        registry.changes(may, RUN_DATE).collect(),
        [
            (mobile(1), False, 1, "keep"),
            (mobile(2), False, 2, "delete"),
            (mobile(3), False, 13, "update"),
            (mobile(4), True, None, "update"),
            (mobile(5), False, 15, "insert"),
        ],
    )


def test_incremental_update_matches_full_rebuild_with_opt_out_90_days_late(
    spark, tmp_path
):
    initial_calls = [
        make_call(mobile(n), datetime(2026, 1, 5), "Agendado", wrap=5) for n in (1, 2)
    ]
    late_calls = [
        make_call(mobile(1), datetime(2026, 1, 31), "Sem interesse", wrap=5),
        make_call(mobile(2), datetime(2026, 1, 4), "Sem interesse", wrap=5),
    ]
    incremental, rebuilt = (
        DoNotCallRegistry(spark, f"{tmp_path}/{name}") for name in ("merged", "fresh")
    )
    empty_blacklist_df = table(spark, "blacklist", [])
    incremental.bring_to(
        date(2026, 5, 1), table(spark, "calls", initial_calls), empty_blacklist_df
    )
    for registry in (incremental, rebuilt):
        registry.bring_to(
            RUN_DATE,
            table(spark, "calls", initial_calls + late_calls),
            empty_blacklist_df,
        )
    assert (
        incremental.read().collect()
        == rebuilt.read().collect()
        == [(mobile(1), False, 3)]
    )


def test_same_day_rerun_writes_only_new_changes(spark, tmp_path):
    registry = DoNotCallRegistry(spark, str(tmp_path))
    for numbers in ([1], [1, 2], [1, 2]):
        blacklist_df = table(
            spark, "blacklist", [{"telefone": mobile(n)} for n in numbers]
        )
        registry.bring_to(RUN_DATE, table(spark, "calls", []), blacklist_df)
    assert_same_rows(
        registry.read(RUN_DATE).collect(), [(mobile(n), True, None) for n in (1, 2)]
    )
    assert (
        registry.current_as_of() == RUN_DATE and len([*tmp_path.glob("changes-*")]) == 2
    )


def test_backfill_resumes_and_reprocesses_individual_dates(spark, tmp_path):
    def backfill(number, start_month, end_month, **options):
        calls_df = table(
            spark, "calls", [make_call(mobile(number), datetime(2025, 9, 1), "Recusa")]
        )
        scores_df = backfill_call_scores(
            calls_df,
            date(*start_month, 1),
            date(*end_month, 1),
            str(tmp_path),
            **options,
        )
        return {row.run_date.month: row.phone_number for row in scores_df.collect()}

    assert backfill(1, (2025, 9), (2025, 11)) == {10: mobile(1), 11: mobile(1)}
    assert backfill(2, (2025, 10), (2025, 10), redo=True) == {10: mobile(2)}
    resumed = backfill(3, (2025, 9), (2026, 4))
    assert resumed == {
        10: mobile(2),
        11: mobile(1),
        **dict.fromkeys([12, 1, 2, 3], mobile(3)),
    }
