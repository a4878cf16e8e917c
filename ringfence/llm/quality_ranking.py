"""Rank documents by quality with the Bradley-Terry model (1952).

A document's merit (its raw score) is linear in its features, and it is preferred to another with
probability sigmoid(merit - other merit). The weights are therefore fitted with a logistic loss on
the feature differences of preference pairs. Raw scores are only relative, so the cutoff is set at
a quantile of the corpus.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, exp, length, struct

from ringfence.llm.corpus import chunks, apply_text_udf, sanitize_text, expand_struct
from ringfence.llm.text_statistics import RATIO_FEATURES, count, compute_ratios
from ringfence.llm.training import (
    best_threshold_index,
    get_valid_labels,
    sample_labelled_texts,
    sample_texts,
    sigmoid,
)
from ringfence.operators.joins import join_lookup

ROWS_PER_LABEL = 2_000
PAIRS = 40_000
# The precision of the prior on each weight, which keeps them finite when no pair is misordered.
PRIOR_PRECISION = 1.0
# Histogram bin width, and so the resolution of quantiles. Raw scores are bounded, so the number
# of bins is too.
SCORE_STEP = 0.01


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model, with a raw score cutoff `cut` at the given `quantile` of a corpus."""

    weights: np.ndarray
    cut: float = 0.0
    quantile: float | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "quality",
        rows_per_label: int = ROWS_PER_LABEL,
        max_pairs: int = PAIRS,
    ) -> "QualityRanker":
        """Fit on up to `max_pairs` random pairs of a good document (label 1) and a bad one.

        Pairs are sampled from at most `rows_per_label` documents per label. The cutoff is set at
        the quantile of all `docs` that misclassifies the fewest labelled documents. Null and
        conflicting labels are ignored. Unless both labels occur, every document passes.
        """
        valid_labels = get_valid_labels(labels, column)
        texts, targets = sample_labelled_texts(docs, valid_labels, rows_per_label)
        features = _extract_features(texts)
        rng = np.random.default_rng(0)
        good = features[targets == 1]
        bad = features[targets == 0]
        max_pairs = min(max_pairs, len(good) * len(bad))
        ranker = cls(
            _fit_weights(rng.choice(good, max_pairs) - rng.choice(bad, max_pairs))
        )

        binned = join_lookup(
            docs.select("doc_id", ranker._step()), valid_labels, ["doc_id"]
        )
        cutoffs, (total_below, bad_below, good_below) = _cumulative_counts(
            binned,
            F.count("*"),
            count_if(col("label") == 0),
            count_if(col("label") == 1),
        )
        best_index = best_threshold_index(cutoffs, (good_below - bad_below)[:-1])
        return ranker._cut_at(
            total_below[best_index] / max(total_below[-1], 1), cutoffs, total_below
        )

    @classmethod
    def fit_preferences(
        cls, preferences: DataFrame, max_pairs: int = PAIRS
    ) -> "QualityRanker":
        """Fit on up to `max_pairs` rows of `better` and `worse` texts, without setting a cutoff."""
        better = sanitize_text("better")
        concatenated = concat(better, sanitize_text("worse")).alias("text")
        sample = sample_texts(
            preferences.select(concatenated, length(better).alias("split")), max_pairs
        )
        rows = list(zip(sample["text"].to_pylist(), sample["split"].to_pylist()))
        winners = pa.array([text[:split] for text, split in rows], pa.string())
        losers = pa.array([text[split:] for text, split in rows], pa.string())
        return cls(_fit_weights(_extract_features(winners) - _extract_features(losers)))

    def at_quantile(self, docs: DataFrame, quantile: float) -> "QualityRanker":
        """Return a copy whose cutoff rejects the bottom `quantile` of `docs`, or fewer on ties."""
        cutoffs, (total_below,) = _cumulative_counts(
            docs.select(self._step()), F.count("*")
        )
        return self._cut_at(quantile, cutoffs, total_below)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the `merit`, `score` and `predicted` columns.

        `score` ranges from 0 to 1 and equals `threshold` at the cutoff. `predicted` is 1 at or
        above the cutoff. A null or empty text has all-zero features and a merit of 0.
        """
        merit = self._merit()
        score = 1 / (1 + (1 / threshold - 1) * exp(self.cut - merit))
        predicted = (score >= threshold).cast("int")
        fields = (
            merit.alias("merit"),
            score.alias("score"),
            predicted.alias("predicted"),
        )
        return expand_struct(docs, struct(*fields))

    def _merit(self) -> Column:
        weights = self.weights

        def compute_raw_scores(texts: pa.Array) -> pa.Array:
            return pa.array((_extract_features(texts) * weights).sum(axis=1))

        return apply_text_udf(compute_raw_scores, "double", sanitize_text())

    def _step(self) -> Column:
        return F.round(self._merit() / SCORE_STEP).alias("step")

    def _cut_at(
        self, quantile: float, cutoffs: np.ndarray, total_below: np.ndarray
    ) -> "QualityRanker":
        if not 0 <= quantile <= 1:
            raise ValueError("a quantile lies between 0 and 1")
        index = (
            np.searchsorted(
                total_below[:-1] / max(total_below[-1], 1), quantile, "right"
            )
            - 1
        )
        return replace(self, cut=float(cutoffs[index]), quantile=float(quantile))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the ratio features and their squares, so a score can peak at an intermediate value."""
    ratios = np.vstack(
        [
            np.empty((0, len(RATIO_FEATURES))),
            *(compute_ratios(count(c)) for c in chunks(texts)),
        ]
    )
    return np.hstack([ratios, ratios**2])


def _fit_weights(differences: np.ndarray, iterations: int = 25) -> np.ndarray:
    """Minimize sum(log(1 + exp(-differences @ weights))) with a normal prior by Newton's method."""
    weights = np.zeros(differences.shape[1])
    prior = PRIOR_PRECISION * np.eye(differences.shape[1])
    for _ in range(iterations):
        error_prob = sigmoid(-differences @ weights)
        hessian = differences.T * (error_prob * (1 - error_prob)) @ differences + prior
        weights += np.linalg.solve(
            hessian, differences.T @ error_prob - prior @ weights
        )
    return weights


def _cumulative_counts(
    binned: DataFrame, *count_exprs: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cutoffs and the cumulative counts below them.

    Each cutoff lies midway between an observed score bin and the previous one. Each row of
    cumulative counts ends with the overall total.
    """
    rows = sorted(binned.groupBy("step").agg(*count_exprs).collect()) or [
        (0,) * (1 + len(count_exprs))
    ]
    bins, *counts = np.array(rows, float).T
    cutoffs = (bins + np.append(bins[0] - 1, bins[:-1])) / 2 * SCORE_STEP
    return cutoffs, np.cumsum(np.insert(counts, 0, 0, axis=1), axis=1)
