"""Single-pass approximate dashboard metrics that shuffle mergeable sketches instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from ringfence.functions.dates import month_of, seconds_between
from ringfence.functions.measures import floor_div
from ringfence.plans.events import get_dialed_calls, get_timestamped_calls

ALL_TIME_PERIOD = "all"
# Merge sketches in two stages so that no single task receives one from every input split.
SKETCHES_PER_MERGE = 1_000


def estimate_campaign_reach(calls: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct phones dialed and reached per campaign, by month and overall.

    The HyperLogLog sketches have 2 ** `precision` registers; 15 gives a standard error of 0.6%.
    The overall estimate is the union of the monthly sketches, so each phone is counted once.
    """
    monthly_sketches = (
        get_timestamped_calls(calls.filter(col("campaign_id").isNotNull()))
        .groupBy("campaign_id", month_of("start_agent_date").alias("month"))
        .agg(
            count("*").alias("attempts"),
            hll_sketch_agg("phone", precision).alias("dialed"),
            hll_sketch_agg(when(col("answered"), col("phone")), precision).alias(
                "reached"
            ),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), lit(ALL_TIME_PERIOD))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("campaign_id", "period")
        .agg(
            F.sum("attempts").alias("attempts"),
            hll_sketch_estimate(hll_union_agg("dialed")).alias("phones_dialed"),
            hll_sketch_estimate(hll_union_agg("reached")).alias("phones_reached"),
        )
    )


def estimate_handling_quantiles(calls: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p50, p90 and p99 handling time (talk plus wrap-up seconds) per campaign and month.

    Each quantile is an observed value with a relative rank error of at most 1 / `accuracy`.
    """
    start = col("start_agent_date")
    end = col("end_agent_date")
    wrap_up = col("wrap_duration")
    quantiles = percentile_approx(
        seconds_between(start, end) + wrap_up, [0.5, 0.9, 0.99], accuracy
    )
    return (
        calls.filter((wrap_up > 0) & (end >= start))
        .groupBy("campaign_id", month_of(start).alias("month"))
        .agg(
            count("*").alias("answered"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def estimate_most_dialed(calls: DataFrame, inverse_threshold: int = 2_000) -> DataFrame:
    """Find heavy hitters: phones with more than 1 / `inverse_threshold` of all attempts.

    These are typically placeholder or switchboard numbers. A frequent-items sketch never
    underestimates, so there are no false negatives. Using 12 counters per possible heavy hitter
    keeps the overestimate below a third of the threshold.
    """
    num_counters = 12 * inverse_threshold
    sketch = expr(f"approx_top_k_accumulate(phone, {num_counters})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {num_counters})")
    frequent_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(2 * inverse_threshold)
    )
    return (
        get_dialed_calls(calls)
        .groupBy(floor_div(spark_partition_id(), SKETCHES_PER_MERGE).alias("splits"))
        .agg(sketch.alias("sketch"), count("*").alias("calls"))
        # Merging zero sketches fails, so group by a constant: empty input then yields no groups.
        .groupBy(lit(ALL_TIME_PERIOD))
        .agg(frequent_items.alias("frequent"), F.sum("calls").alias("total_calls"))
        .select(inline("frequent").alias("phone", "estimated_calls"), "total_calls")
        .filter(col("estimated_calls") * inverse_threshold > col("total_calls"))
    )
