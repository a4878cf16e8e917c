"""Filter documents with two fixed rules and an isolation forest on their text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, floor, struct, xxhash64

from ringfence.llm.corpus import (
    apply_text_udf,
    struct_array,
    sanitize_text,
    expand_struct,
)
from ringfence.llm.isolation_forest import IsolationForest
from ringfence.llm.text_statistics import (
    COUNT_DESCRIPTIONS,
    RATIO_FEATURES,
    count,
    compute_ratios,
)
from ringfence.llm.training import (
    best_threshold_index,
    get_valid_labels,
    compute_labelled_values,
)
from ringfence.storage import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 10_000

# Repetition has its own fixed rule, so the forest should not penalize what that rule allows.
_FEATURE_NAMES = tuple(name for name in RATIO_FEATURES if name != "n_repeat_words")
_SCORE_STEPS = 1000
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_DESCRIPTIONS)


@dataclass(frozen=True)
class QualityRules:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "quality",
        sample_rows: int = SAMPLE_ROWS,
    ) -> "QualityRules":
        """Fit on the labelled documents (1 is good) that pass the fixed rules.

        The forest is trained on at most `sample_rows` of them, regardless of label. The threshold
        minimizes classification errors over all of them. Null and conflicting labels are ignored,
        and unless both labels occur the forest rejects nothing.
        """
        counts = apply_text_udf(
            lambda texts: struct_array(**count(texts)), _COUNTS_SCHEMA, sanitize_text()
        )
        labelled = compute_labelled_values(
            docs, get_valid_labels(labels, column), counts
        )
        labelled = materialize(labelled.select("value.*", "label"))
        labelled = labelled.filter(~_violates_fixed_rules(labelled))
        sample = (
            labelled.orderBy(xxhash64(*labelled.columns)).limit(sample_rows).toArrow()
        )
        forest = IsolationForest.fit(compute_ratios(sample, _FEATURE_NAMES))
        return cls(forest, _calibrate_threshold(forest, labelled))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the counts in `COUNT_DESCRIPTIONS`, plus `base_failed`, `anomaly_score` and `kept`.

        `base_failed` flags documents with fewer than MIN_WORDS words, or more than
        MAX_REPEATED_PERCENT of them in repeated windows. These are always rejected, as are those
        scoring at or above the threshold. A null or empty text has counts of 0 and fails.
        """
        return expand_struct(docs, self._verdict())

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that `apply` marks as kept, preserving the input schema."""
        return docs.filter(self._verdict()["kept"])

    def _verdict(self) -> Column:
        forest, threshold = self.forest, self.threshold

        def evaluate_batch(texts: pa.Array) -> pa.Array:
            counts = count(texts)
            base_failed = _violates_fixed_rules(counts)
            scores = forest.score(compute_ratios(counts, _FEATURE_NAMES))
            keep_mask = ~base_failed & (scores < threshold)
            return struct_array(
                **counts, base_failed=base_failed, anomaly_score=scores, kept=keep_mask
            )

        schema = (
            f"{_COUNTS_SCHEMA}, base_failed boolean, anomaly_score double, kept boolean"
        )
        return apply_text_udf(evaluate_batch, schema, sanitize_text())


def _violates_fixed_rules(
    counts: DataFrame | dict[str, np.ndarray],
) -> Column | np.ndarray:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | too_repetitive


def _calibrate_threshold(forest: IsolationForest, labelled: DataFrame) -> float:
    @arrow_udf("double")
    def score(counts: pa.Array) -> pa.Array:
        return pa.array(
            forest.score(
                compute_ratios(pa.Table.from_struct_array(counts), _FEATURE_NAMES)
            )
        )

    binned = labelled.select(
        "label", floor(score(struct(*COUNT_DESCRIPTIONS)) * _SCORE_STEPS).alias("step")
    )
    bad_counts, good_counts = histogram = np.zeros((2, _SCORE_STEPS + 1))
    for label, bin_index, n_docs in binned.groupBy("label", "step").count().collect():
        histogram[label, bin_index] = n_docs
    if not (bad_counts.any() and good_counts.any()):
        return np.inf
    thresholds = np.arange(1, _SCORE_STEPS + 2) / _SCORE_STEPS
    return float(
        thresholds[
            best_threshold_index(
                thresholds,
                np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts),
            )
        ]
    )
