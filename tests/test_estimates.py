"""Test that sketch estimates stay within their documented error bounds."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, format_string, lit

from ringfence.plans.compliance import blacklist
from ringfence.plans.compliance.queries import approx_blacklist_screen
from ringfence.plans.reports import estimates, queries
from tests.support.compare import database
from tests.support.plain_files import normalize_phone
from tests.support.tables import make_call, frame, table


def test_campaign_reach_is_within_five_percent(spark, data_dir):
    attempts, dialed, reached = Counter(), {}, {}
    for campaign, month, number, wrap in (
        database(data_dir)
        .sql(
            "SELECT campaign_id, strftime(start_agent_date, '%Y-%m'), phone_number, wrap_duration "
            "FROM calls WHERE campaign_id NOT NULL AND start_agent_date NOT NULL"
        )
        .fetchall()
    ):
        for key in (
            [(campaign, month), (campaign, "all")] if normalize_phone(number) else []
        ):
            attempts[key] += 1
            dialed.setdefault(key, set()).add(normalize_phone(number))
            reached.setdefault(key, set()).update(
                [normalize_phone(number)] if (wrap or 0) > 0 else []
            )
    actual = {
        row[:2]: row for row in queries.approx_campaign_reach(spark, data_dir).collect()
    }
    assert {key: row.attempts for key, row in actual.items()} == attempts
    for key, row in actual.items():
        assert row.phones_dialed == pytest.approx(len(dialed[key]), rel=0.05)
        assert row.phones_reached == pytest.approx(len(reached[key]), rel=0.05)


def test_campaign_reach_is_zero_without_answered_calls(spark):
    reach = estimates.estimate_campaign_reach(
        table(spark, "calls", [make_call()])
    ).collect()
    assert [(row.phones_dialed, row.phones_reached) for row in reach] == [
        (1, 0),
        (1, 0),
    ]


def test_handling_quantiles_rank_error_is_within_one_percent(spark, data_dir):
    exact = database(data_dir).sql(
        "SELECT campaign_id, date_trunc('month', start_agent_date)::DATE, list_sort(list("
        "epoch_us(end_agent_date - start_agent_date) // 1000000 + wrap_duration)) FROM calls "
        "WHERE wrap_duration > 0 AND end_agent_date >= start_agent_date GROUP BY ALL"
    )
    durations = {
        (campaign, month): seconds for campaign, month, seconds in exact.fetchall()
    }
    actual = {
        row[:2]: row
        for row in queries.approx_handling_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == durations.keys()
    for key, row in actual.items():
        n = len(durations[key])
        assert row.answered == n and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = [
                rank
                for rank, duration in enumerate(durations[key], 1)
                if duration == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def assert_frequent_phones(actual, counts: Counter):
    total = counts.total()
    assert {row.total_calls for row in actual} == {total}
    assert {row.phone for row in actual} >= {
        p for p, n in counts.items() if n > total / 2000
    }
    for row in actual:
        assert counts[row.phone] >= total / 4000
        assert abs(row.estimated_calls - counts[row.phone]) <= total / 4000


def test_most_dialed_includes_all_frequent_phones(spark, data_dir):
    numbers = database(data_dir).sql("SELECT phone_number FROM calls").fetchall()
    counts = Counter(filter(None, (normalize_phone(number) for (number,) in numbers)))
    assert_frequent_phones(
        queries.approx_most_dialed(spark, data_dir).collect(), counts
    )


def test_most_dialed_is_accurate_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 3)
    phone = expr("string(if(id % 4 = 0, int(sqrt(id)), id))")
    calls = spark.range(400_000, numPartitions=8).select(
        phone.alias("phone_number"), lit(0).alias("wrap_duration")
    )
    counts = Counter(str(int(n**0.5) if n % 4 == 0 else n) for n in range(400_000))
    assert_frequent_phones(estimates.estimate_most_dialed(calls).collect(), counts)


def test_most_dialed_is_empty_without_phones(spark):
    assert (
        estimates.estimate_most_dialed(
            table(spark, "calls", [make_call("anonimo")])
        ).collect()
        == []
    )


def test_blacklist_bloom_filter_has_no_false_negatives(spark, data_dir):
    db = database(data_dir)
    blacklisted = {
        normalize_phone(raw)
        for (raw,) in db.sql("SELECT telefone FROM blacklist").fetchall()
    }
    raw_phones = db.sql(
        "SELECT coalesce(phone_1, phone, celular) FROM leads"
    ).fetchall()
    lead_counts = Counter(filter(None, (normalize_phone(raw) for (raw,) in raw_phones)))
    actual = approx_blacklist_screen(spark, data_dir).collect()
    flagged = {row.phone for row in actual if row.maybe_blacklisted}
    assert {row.phone: row.lead_rows for row in actual} == lead_counts
    assert flagged >= blacklisted & set(lead_counts)
    assert len(flagged - blacklisted) <= 0.01 * len(set(lead_counts) - blacklisted) + 3


@pytest.mark.parametrize("entries", [0, 1, 30_000])
def test_blacklist_bloom_filter_size_and_false_positive_rate(spark, tmp_path, entries):
    def make_phones(count: int, column_name: str):
        return spark.range(count).select(
            "id", format_string("119%08d", "id").alias(column_name)
        )

    path = f"{tmp_path}/summary"
    blacklist.write_blacklist_bloom_filter(make_phones(entries, "telefone"), path)
    assert (
        sum(file.stat().st_size for file in Path(path).iterdir()) <= 4 * entries + 4096
    )
    screened_df = blacklist.screen_with_bloom_filter(make_phones(60_000, "phone"), path)
    flagged_df = screened_df.filter("maybe_blacklisted")
    assert flagged_df.filter(col("id") < entries).count() == entries
    assert flagged_df.count() - entries <= 0.003 * (60_000 - entries)
    null_phone_df = blacklist.screen_with_bloom_filter(
        frame(spark, "phone string", [(None,)]), path
    )
    assert null_phone_df.first().maybe_blacklisted is False
