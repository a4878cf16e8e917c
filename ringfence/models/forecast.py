"""Forecast daily dial attempts per campaign several weeks ahead, for workforce planning."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    try_divide,
    when,
)

from ringfence.functions.dates import day_of
from ringfence.operators.filters import filter_time_window
from ringfence.plans.events import deduplicate_calls

BASELINE_WEEKS = 4
# Half-lives of the exponential decay weights, in weeks: one for the current level, and one for
# the slower-moving trend and weekday seasonality.
LEVEL_HALF_LIFE = 4
SHAPE_HALF_LIFE = 8
# Weekly growth has a prior scale of about 10%, and is clipped to that range when extrapolating.
MAX_GROWTH = 0.1


def _count_daily_calls(calls: DataFrame, cutoff: date, horizon_weeks: int) -> DataFrame:
    """Count daily calls over the history and horizon of each campaign seen before the cutoff.

    `offset` is the number of days from the cutoff. Missing days are zero-filled, back to the start
    of the baseline window if the campaign's first day (`began`) is later than that.
    """
    filtered_calls = (
        filter_time_window(
            calls, "start_agent_date", before=cutoff + timedelta(weeks=horizon_weeks)
        )
        .dropna(subset="campaign_id")
        .withColumn("offset", datediff(day_of("start_agent_date"), lit(cutoff)))
    )
    daily_counts = (
        deduplicate_calls(filtered_calls, "campaign_id", "offset")
        .groupBy("campaign_id", "offset")
        .agg(count("*").alias("actual"))
    )
    campaigns = (
        filtered_calls.groupBy("campaign_id")
        .agg(F.min("offset").alias("began"))
        .filter("began < 0")
    )
    offsets = sequence(
        least("began", lit(-7 * BASELINE_WEEKS)), lit(7 * horizon_weeks - 1)
    )
    date_spine = campaigns.withColumn("offset", explode(offsets))
    return date_spine.join(daily_counts, ["campaign_id", "offset"], "left").fillna(
        {"actual": 0}
    )


def call_volume_forecast(
    calls: DataFrame, cutoff: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return `forecast`, `actual` and `baseline` volumes per campaign and day from `cutoff` on.

    The forecast is level * weekly growth * weekday seasonality, rounded to three decimals. All
    three are fitted on the campaign's full history with exponentially decaying weights. Growth is
    the slope of the log weekly means, additionally weighted by call volume. The baseline is the
    unweighted mean of the same weekday over the last four weeks. Neither the forecast nor the
    baseline uses calls on or after the cutoff.
    """
    campaign_window = Window.partitionBy("campaign_id")
    weekday_window = Window.partitionBy("campaign_id", pmod("offset", lit(7)))
    week = col("week")
    past = col("past")
    actual = col("actual")

    def sum_over(value: Column, window: WindowSpec = campaign_window) -> Column:
        return F.sum(value).over(window)

    def decay_weight(half_life: int, growth: Column | int = 0) -> Column:
        return when(past.isNotNull(), exp((math.log(2) / half_life + growth) * week))

    shape_weight = decay_weight(SHAPE_HALF_LIFE)
    centred_week = week - col("mean_week")
    slope_precision = sum_over(shape_weight * past * centred_week**2) + MAX_GROWTH**-2
    slope = coalesce(
        sum_over(shape_weight * past * centred_week * log("week_mean"))
        / slope_precision,
        lit(0),
    )
    seasonality = try_divide(
        sum_over(shape_weight * past, weekday_window),
        sum_over(shape_weight, weekday_window),
    )
    expected = sum_over(decay_weight(LEVEL_HALF_LIFE, col("growth")) * col("pattern"))
    level = try_divide(sum_over(decay_weight(LEVEL_HALF_LIFE) * past), expected)
    forecast = coalesce(level * exp(col("growth") * week) * col("pattern"), lit(0))
    baseline_actuals = when(week.between(-BASELINE_WEEKS, -1), actual)
    return (
        _count_daily_calls(calls, cutoff, horizon_weeks)
        .withColumn("week", floor(col("offset") / 7))
        .withColumn("past", when(col("offset").between(col("began"), -1), actual))
        .withColumn(
            "mean_week",
            try_divide(
                sum_over(shape_weight * past * week), sum_over(shape_weight * past)
            ),
        )
        .withColumn(
            "week_mean", avg(past).over(Window.partitionBy("campaign_id", "week"))
        )
        .withColumn("growth", least(greatest(slope, lit(-MAX_GROWTH)), lit(MAX_GROWTH)))
        .withColumn("pattern", seasonality)
        .select(
            "campaign_id",
            date_add(lit(cutoff), col("offset")).alias("day"),
            "actual",
            avg(baseline_actuals).over(weekday_window).alias("baseline"),
            F.round(forecast, 3).alias("forecast"),
        )
        .filter(col("day") >= lit(cutoff))
    )
