"""Train, save and apply a logistic regression model on categorical features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    log2,
    try_divide,
)

from ringfence.sinks.datasets import replace_dataset, staging
from ringfence.storage import Folder, materialize

HASH_BUCKETS = 1 << 13
MAX_ITERATIONS = 30
# L2 penalty, expressed as the precision of each weight's prior. Shrinks rare categories to the mean.
PRIOR_PRECISION = 10.0
# Probabilities are clipped to [MIN_PROBABILITY, 1 - MIN_PROBABILITY].
MIN_PROBABILITY = 1e-6


def rate_bucket(
    successes: Column | str, trials: Column | str, bands: int = 10
) -> Column:
    """Bucket the trial count and success rate into one category. Null counts are treated as 0."""
    successes = coalesce(successes, lit(0))
    trials = coalesce(trials, lit(0))
    count_bucket = least(ceil(log2(trials + 1)), lit(5))
    return concat_ws("/", count_bucket, ceil(try_divide(successes * bands, trials)))


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Fit a model of boolean `label_col` on string `feature_cols` and save it to `model_path`.

    Identical examples are aggregated into one weighted row, so each iteration scans the distinct
    combinations instead of the full history. Feature hashing needs no vocabulary, so null and
    unseen values need no special handling.
    """
    spark = examples.sparkSession
    aggregated = examples.groupBy(
        *feature_cols, col(label_col).cast("long").alias("label")
    ).count()
    # One featureless example per class keeps the fit finite on empty or single-class data.
    pseudo_examples = spark.range(2, numPartitions=1).selectExpr(
        "id AS label", "1L AS count"
    )
    weighted = materialize(
        aggregated.unionByName(pseudo_examples, allowMissingColumns=True)
    )
    total_weight = weighted.agg(F.sum("count")).first()[0]

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASH_BUCKETS
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, regression]).fit(weighted)

    target_dir = Folder(spark, model_path)
    with staging(spark, target_dir.parent.uri) as staging_dir:
        model.save(staging_dir.uri)
        replace_dataset(staging_dir, target_dir)


def score(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the saved model's predicted probability, strictly between 0 and 1, as `output_col`."""
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    return (
        PipelineModel.load(model_path)
        .transform(df)
        .select(*df.columns, clipped.alias(output_col))
    )
