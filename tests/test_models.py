"""Tests that the models outperform simple baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from ringfence.models import (
    forecast,
    logistic,
    offers,
    propensity,
    queries,
    segments,
    waits,
)
from ringfence.rules.scopes import RUN_DATE
from ringfence.sources.tables import Tables
from tests.support.compare import assert_same_rows, database
from tests.support.tables import (
    time_from_noon,
    make_call,
    frame,
    mobile,
    table,
    make_tables,
    make_ticket,
)


@pytest.fixture
def large_dir(samples):
    return str(samples / "sf0.1")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(labels: pd.Series, scores) -> float:
    return -np.mean(np.where(labels, np.log(scores), np.log(1 - scores)))


# Per classifier: a query for its examples (id, label, time), training cutoff and scoring period.
EXAMPLES = {
    "answer_propensity": (
        "SELECT DISTINCT call_id, coalesce(wrap_duration > 0, false), start_agent_date FROM calls",
        ("2026-05-01", "2026-05-01", "9999-01-01"),
    ),
    "enrollment_propensity": (
        "SELECT subscription_id, person_stage = 'enrolled', registration_at FROM applicants "
        "WHERE subscription_id NOT NULL QUALIFY person_stage NOT NULL AND row_number() OVER "
        "(PARTITION BY subscription_id ORDER BY last_activity_at DESC NULLS LAST, row_id DESC) = 1",
        ("2026-04-01", "2026-04-01", "9999-01-01"),
    ),
    "payment_default_risk": (
        "SELECT DISTINCT payment_id, coalesce(data_baixa > data_vencto + 30, true), data_vencto "
        "FROM payments WHERE cliente NOT NULL",
        ("2026-03-01", "2026-04-01", "2026-05-01"),
    ),
}


def run_and_check_classifier(
    spark, data_dir, name
) -> tuple[pd.Series, pd.Series, float]:
    """Run a classifier, validate its output, and return labels, scores and the training base rate."""
    sql, (train_end, test_start, test_end) = EXAMPLES[name]
    examples = f"({sql}) examples(id, label, time)"
    db = database(data_dir)
    scored_pdf = getattr(queries, name)(spark, data_dir).toArrow().to_pandas()
    ids = scored_pdf.iloc[:, 0]
    labels = scored_pdf.iloc[:, -2]
    scores = scored_pdf.iloc[:, -1]
    held_out = db.sql(
        f"SELECT id, label FROM {examples} WHERE time >= '{test_start}' AND time < '{test_end}'"
    )
    assert_same_rows(zip(ids.tolist(), labels.tolist()), held_out.fetchall())
    assert ((scores > 0) & (scores < 1)).all()
    base_rate = db.sql(
        f"SELECT avg(label::INT) FROM {examples} WHERE time < '{train_end}'"
    )
    return labels, scores, base_rate.fetchall()[0][0]


@pytest.mark.parametrize(
    "name, least_area",
    [
        ("answer_propensity", 0.63),
        ("enrollment_propensity", 0.63),
        ("payment_default_risk", 0.65),
    ],
)
def test_classifier_outperforms_base_rate(spark, large_dir, name, least_area):
    labels, scores, base_rate = run_and_check_classifier(spark, large_dir, name)
    assert area_under_curve(labels, scores) >= least_area
    assert log_loss(labels, scores) < log_loss(labels, base_rate)


@pytest.mark.parametrize("name", EXAMPLES)
def test_classifier_scores_all_edge_case_rows(spark, hostile_dir, name):
    run_and_check_classifier(spark, hostile_dir, name)


def assert_same_scores(left, right):
    left, right = (
        df.toArrow().to_pandas().sort_values(df.columns[0]) for df in (left, right)
    )
    assert not np.array_equal(left.iloc[:, -2], right.iloc[:, -2])
    np.testing.assert_allclose(left.iloc[:, -1], right.iloc[:, -1], atol=1e-9)


def test_answer_propensity_has_no_target_leakage(spark, samples, tmp_path):
    calls = Tables(spark, str(samples / "sf0.01")).calls
    cutoff = date(2026, 5, 1)
    is_before_cutoff = col("start_agent_date") < lit(cutoff)
    outcome = {"wrap_duration": 9, "disposition_nivel_1": "BadNumber"}
    modified_df = calls.withColumns(
        {
            name: when(is_before_cutoff, col(name)).otherwise(value)
            for name, value in outcome.items()
        }
    )
    assert_same_scores(
        propensity.answer_propensity(calls, cutoff, f"{tmp_path}/one"),
        propensity.answer_propensity(modified_df, cutoff, f"{tmp_path}/other"),
    )


def test_default_risk_has_no_temporal_or_target_leakage(spark, samples, tmp_path):
    payments = Tables(spark, str(samples / "sf0.01")).payments
    month = date(2026, 4, 1)
    is_before_cutoff = (col("data_baixa") < lit(month)) & (
        col("data_vencto") < lit(month)
    )
    modified_df = payments.withColumn(
        "data_baixa", when(is_before_cutoff, col("data_baixa"))
    )
    assert_same_scores(
        propensity.payment_default_risk(payments, month, f"{tmp_path}/one"),
        propensity.payment_default_risk(modified_df, month, f"{tmp_path}/other"),
    )


@pytest.mark.parametrize("history", [[], [("a", True)] * 5])
def test_model_handles_empty_or_single_class_training_data(spark, tmp_path, history):
    path = f"{tmp_path}/model"
    logistic.train(
        frame(spark, "kind string, won boolean", history), ["kind"], "won", path
    )
    scored_df = logistic.score(
        frame(spark, "kind string", [("a",), ("new",), (None,)]), path, "p"
    )
    assert [0 < row.p < 1 for row in scored_df.collect()] == [True] * 3


def test_segmentation_converges_to_compact_clusters(spark, data_dir, tmp_path):
    summary_path = f"{tmp_path}/segments"
    actual = segments.contact_segments(
        Tables(spark, data_dir).calls, RUN_DATE, summary_path
    )
    actual = actual.toArrow().to_pandas()
    expected_features = database(data_dir).sql(
        r"SELECT regexp_replace(regexp_replace(phone_number, '\D', '', 'g'), "
        r"'^55(\d{10,11})$', '\1') AS phone, "
        "count(*), avg(coalesce(wrap_duration > 0, false)::INT), "
        "DATE '2026-06-01' - max(start_agent_date)::DATE FROM (SELECT DISTINCT * FROM calls) "
        "WHERE start_agent_date NOT NULL AND phone <> '' GROUP BY 1"
    )
    assert_same_rows(
        actual.drop(columns="segment").itertuples(index=False),
        expected_features.fetchall(),
    )

    points = np.column_stack(
        [np.log(actual.call_count), actual.answer_share, actual.days_idle]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(actual.segment) == set(range(5))
    centroids = np.array([points[actual.segment == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.97
    assert ((points - centroids[actual.segment]) ** 2).sum() <= 0.45 * (points**2).sum()
    sizes = {
        row.segment: row.phones for row in spark.read.parquet(summary_path).collect()
    }
    assert sizes == Counter(actual.segment)


@pytest.mark.parametrize("days, distinct", [([], 0), ([0, 0], 1), ([0, 0, 5], 2)])
def test_phones_with_identical_features_share_segment_on_small_inputs(
    spark, tmp_path, days, distinct
):
    calls = table(
        spark,
        "calls",
        [make_call(mobile(n), time_from_noon(days=day)) for n, day in enumerate(days)],
    )
    actual = segments.contact_segments(
        calls, RUN_DATE, f"{tmp_path}/segments"
    ).collect()
    assert len(actual) == len(days) and len({row.segment for row in actual}) == distinct


def test_forecast_outperforms_weekday_mean(spark, large_dir):
    forecast_pdf = queries.call_volume_forecast(spark, large_dir).toArrow().to_pandas()
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() < (
        forecast_pdf.baseline - forecast_pdf.actual
    ).abs().sum()


def test_forecast_reports_actuals_and_baseline_without_temporal_leakage(
    spark, data_dir
):
    cutoff = date(2026, 5, 4)
    calls = Tables(spark, data_dir).calls
    daily_counts = database(data_dir).sql(
        "SELECT campaign_id, start_agent_date::DATE, count(DISTINCT call_id) FROM calls "
        "WHERE campaign_id NOT NULL AND start_agent_date NOT NULL GROUP BY ALL"
    )
    counts = Counter(
        {(campaign, day): n for campaign, day, n in daily_counts.fetchall()}
    )

    def compute_baseline(campaign, day_offset):
        return (
            sum(
                counts[campaign, cutoff + timedelta(day_offset % 7 - 7 * w)]
                for w in (1, 2, 3, 4)
            )
            / 4
        )

    expected = [
        (campaign, day, counts[campaign, day], compute_baseline(campaign, n))
        for campaign in {campaign for campaign, day in counts if day < cutoff}
        for n, day in enumerate(cutoff + timedelta(n) for n in range(28))
    ]
    forecast_df = forecast.call_volume_forecast(calls, cutoff)
    assert_same_rows(forecast_df.drop("forecast").collect(), expected)
    history_only_forecast_df = forecast.call_volume_forecast(
        calls.where(col("start_agent_date") < lit(cutoff)), cutoff
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual").collect(),
        forecast_df.drop("actual").collect(),
    )


def test_forecast_trains_on_calls_from_30_weeks_ago(spark):
    def get_forecast_total(extra_calls: int) -> float:
        days = [*range(17, 240, 3), *[17 + 7 * 30] * extra_calls]
        calls = table(
            spark, "calls", [make_call(start=time_from_noon(days=-n)) for n in days]
        )
        rows = forecast.call_volume_forecast(calls, date(2026, 5, 4)).collect()
        return sum(row.forecast for row in rows)

    baseline_total = get_forecast_total(0)
    assert baseline_total == pytest.approx(28 / 3, rel=0.1)
    assert get_forecast_total(200) != pytest.approx(baseline_total, rel=0.01)


def test_forecast_is_finite_for_inactive_and_new_campaigns(spark):
    calls = [
        make_call(start=time_from_noon(days=-400), campaign_id=1),
        make_call(start=time_from_noon(days=-17), campaign_id=2),
    ]
    rows = forecast.call_volume_forecast(
        table(spark, "calls", calls), date(2026, 5, 4)
    ).collect()
    assert len(rows) == 56 and all(0 <= row.forecast <= 1 for row in rows)
    assert {row.forecast for row in rows if row.campaign_id == 1} == {0}


def get_validated_offers(spark, data_dir):
    """Validate and return offers per buyer, plus programs bought before and after the cutoff."""
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    for buyer, program, is_before_cutoff in (
        database(data_dir)
        .sql(
            "SELECT clienteid, nomeresumido, datahora < '2026-04-01' FROM purchases "
            "JOIN purchase_items USING (compraid) JOIN products USING (produtoid) WHERE ambiente = 'P' "
            "AND clienteid NOT NULL AND datahora NOT NULL AND nomeresumido NOT NULL"
        )
        .fetchall()
    ):
        (past_purchases if is_before_cutoff else future_purchases)[buyer].add(program)
    offers_by_buyer = defaultdict(list)
    for row in sorted(queries.next_program_offers(spark, data_dir).collect()):
        offers_by_buyer[row.clienteid].append(row)
    sold_programs = set().union(*past_purchases.values())
    assert set(offers_by_buyer) <= set(past_purchases)
    for buyer, basket in past_purchases.items():
        rows, candidates = offers_by_buyer[buyer], sold_programs - basket
        assert [row.position for row in rows] == [1, 2, 3][: len(candidates)]
        assert len({row.program for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return (
        {
            buyer: {row.program for row in rows}
            for buyer, rows in offers_by_buyer.items()
        },
        past_purchases,
        future_purchases,
    )


def test_offers_outperform_popularity_baseline(spark, large_dir):
    offers_by_buyer, past_purchases, future_purchases = get_validated_offers(
        spark, large_dir
    )
    buyer_counts = Counter(
        program for basket in past_purchases.values() for program in basket
    )
    best_sellers = sorted(
        buyer_counts, key=lambda program: (-buyer_counts[program], program)
    )
    hits = sum(
        bool(offers_by_buyer[buyer] & future_purchases[buyer])
        for buyer in past_purchases
    )
    baseline_hits = sum(
        bool(
            set([p for p in best_sellers if p not in basket][:3])
            & future_purchases[buyer]
        )
        for buyer, basket in past_purchases.items()
    )
    assert hits >= 1.25 * baseline_hits > 0


def test_offers_are_valid_for_edge_case_orders(spark, hostile_dir):
    get_validated_offers(spark, hostile_dir)


def test_offers_include_only_unpurchased_programs(spark):
    inputs = make_tables(
        spark,
        products=[{"nomeresumido": name} for name in "AB"],
        purchases=[
            {"clienteid": n, "ambiente": "P", "datahora": time_from_noon()}
            for n in (1, 2)
        ],
        purchase_items=[
            {"compraid": o, "produtoid": p} for o, p in [(1, 1), (1, 2), (2, 1)]
        ],
    )
    offers_df = offers.next_program_offers(inputs, RUN_DATE).drop("score")
    assert_same_rows(offers_df.collect(), [(2, 1, "B")])


def test_learns_known_optimal_wait_despite_high_volume_phone(spark):
    rng, calls, tickets = random.Random(5), [], []
    for number in range(1200):
        wait_days = rng.choice([1, 5, 20, 45])
        if number % 2:
            calls.append(
                make_call(
                    mobile(number),
                    time_from_noon(days=-60),
                    "Retorno Agendado ",
                    wrap=5,
                )
            )
        else:
            tickets.append(
                make_ticket(mobile(number), time_from_noon(days=-60), "Em negociacao")
            )
        is_optimal = wait_days == (20 if number % 2 else 5)
        is_answered = rng.random() < (0.7 if is_optimal else 0.3)
        calls.append(
            make_call(
                mobile(number),
                time_from_noon(days=wait_days - 60),
                None,
                wrap=int(is_answered),
            )
        )
    calls += [
        make_call("1130000000", time_from_noon(days=-n), "retorno agendado", wrap=5)
        for n in range(900)
    ]
    calls += [
        make_call("1130000001", time_from_noon(days=n), "Sem tempo", wrap=5)
        for n in (0, 2)
    ]
    calls += [
        make_call("1130000002", time_from_noon(days=n), "Sem interesse", wrap=5)
        for n in (0, 2)
    ]
    learned_waits = waits.learn_recontact_waits(
        table(spark, "calls", calls), table(spark, "chat_tickets", tickets)
    ).select(
        "channel", "outcome", "current_wait_days", "learned_wait_days", "clear_gain"
    )
    assert_same_rows(
        learned_waits.collect(),
        [
            ("call", "retorno agendado", 0, 15, True),
            ("chat", "em negociacao", 7, 3, True),
            ("call", "sem tempo", 180, 180, False),
        ],
    )


def test_waits_are_unchanged_when_answer_rate_is_independent_of_wait(spark):
    rng, calls = random.Random(6), []
    for number in range(3000):
        calls.append(
            make_call(
                mobile(number),
                time_from_noon(days=-60),
                f"Financeiro {number % 10}",
                wrap=5,
            )
        )
        recontact_time = time_from_noon(days=rng.choice([1, 5, 20, 45]) - 60)
        calls.append(
            make_call(
                mobile(number), recontact_time, None, wrap=int(rng.random() < 0.4)
            )
        )
    empty_tickets = table(spark, "chat_tickets", [])
    learned_waits = waits.learn_recontact_waits(
        table(spark, "calls", calls), empty_tickets
    ).collect()
    assert [row.learned_wait_days for row in learned_waits] == [30] * 10
