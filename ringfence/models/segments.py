"""Segment dialed phones by call frequency, answer rate and recency."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from ringfence.functions.dates import day_of, days_since
from ringfence.plans.events import deduplicate_calls, get_timestamped_calls
from ringfence.sinks.datasets import publish
from ringfence.storage import materialize

FEATURE_COLUMNS = ("call_count", "answer_share", "days_idle")


def _feature_expressions() -> list[Column]:
    return [log("call_count"), col("answer_share"), col("days_idle").cast("double")]


def _standardize_features(df: DataFrame) -> Column | None:
    """Return the feature vector scaled to zero mean and unit variance, or None if nothing varies."""
    stats = df.agg(
        *(
            struct(avg(x), stddev_pop(x), F.min(x) < F.max(x))
            for x in _feature_expressions()
        )
    ).first()
    if not any(has_variance for _, _, has_variance in stats):
        return None
    scaled = (
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(_feature_expressions(), stats)
    )
    return array_to_vector(array(*scaled))


def contact_segments(
    calls: DataFrame, as_of: date, summary_path: str, num_segments: int = 5
) -> DataFrame:
    """Assign each dialed phone a k-means `segment`, and publish segment sizes and feature means.

    Phones with identical features are aggregated into one weighted point, so each iteration scans
    far fewer rows than there are phones.
    """
    phone_stats = materialize(
        deduplicate_calls(
            get_timestamped_calls(calls), "phone", "start_agent_date", "answered"
        )
        .groupBy("phone")
        .agg(
            count("*").alias("call_count"),
            (count_if("answered") / count("*")).alias("answer_share"),
            days_since(day_of(F.max("start_agent_date")), as_of).alias("days_idle"),
        )
    )
    features = _standardize_features(phone_stats)
    if features is None:
        segmented = phone_stats.withColumn("segment", lit(0))
    else:
        points = materialize(phone_stats.groupBy(*FEATURE_COLUMNS).count()).withColumn(
            "features", features
        )
        k_means = KMeans(
            k=min(num_segments, points.count()),
            weightCol="count",
            predictionCol="segment",
            maxIter=100,
            tol=5e-3,
            seed=0,
        )
        segmented = k_means.fit(points).transform(
            phone_stats.withColumn("features", features)
        )

    summary = segmented.groupBy("segment").agg(
        count("*").alias("phones"),
        avg(log("call_count")).alias("mean_log_call_count"),
        *(avg(col_name).alias(f"mean_{col_name}") for col_name in FEATURE_COLUMNS),
    )
    publish(summary, summary_path)
    return segmented.select("phone", *FEATURE_COLUMNS, "segment")
