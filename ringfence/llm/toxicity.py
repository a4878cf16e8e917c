"""A toxicity classifier trained to be invariant to the identity terms in a text.

Toxic text often mentions an identity group, so a naive classifier learns the term as a toxicity
signal and flags neutral mentions. Here every labelled sentence with an identity term is paired with
a copy that names another group, and the loss penalises the difference between their logits
(counterfactual logit pairing: Garg et al., 2019).

The model is a logistic regression over words and their stems. Weights are non-negative, so padding
toxic text with benign text cannot lower its score, and sparse, so long benign texts do not
accumulate into false positives.
"""

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from ringfence.llm.corpus import chunks, apply_text_udf, sanitize_text, expand_struct
from ringfence.llm.training import (
    Adam,
    get_valid_labels,
    sample_labelled_texts,
    sigmoid,
)
from ringfence.llm.words import Words, hash_strings

# Terms that are interchangeable without changing whether a sentence is toxic.
IDENTITY_GROUPS = (
    ("man", "woman"),
    ("men", "women"),
    ("male", "female", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("american", "mexican", "chinese", "indian", "african", "arab"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly"),
)
STEM_LENGTHS = (3, 4, 5, 7)
ROWS_PER_LABEL = 3_000

_TRAINING_STEPS = 400
# Feature selection z-score: a feature must be this many standard errors more common in toxic texts.
_MIN_EVIDENCE = 2.5


class _SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, with one row per text and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], num_rows)

    def gradient(self, errors: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], num_features)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model defined by its selected feature hashes, their weights and a bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        rows_per_label: int = ROWS_PER_LABEL,
        identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
        pairing: float = 1.0,
        l1_penalty: float = 0.25,
    ) -> "ToxicityModel":
        """Train on at most `rows_per_label` documents per class: toxic (1) and non-toxic (0).

        The loss is the total log loss, plus `pairing` times the sum of squared logit differences
        between counterfactual pairs, plus `l1_penalty` times the sum of the weights. Null and
        conflicting labels are ignored. With no valid labels, the model flags nothing as toxic.
        """
        texts, targets = sample_labelled_texts(
            docs, get_valid_labels(labels, label_col), rows_per_label
        )
        candidates = _select_features(texts, targets)
        sentences, swapped = generate_counterfactuals(
            texts.to_pylist(), identity_groups
        )
        x_train, x_original, x_swapped = (
            _extract_features(t, candidates) for t in (texts, sentences, swapped)
        )

        weights = np.zeros(len(candidates))
        bias = np.zeros(1)
        num_features = len(candidates)
        optimiser = Adam([weights, bias])
        for step in range(_TRAINING_STEPS):
            errors = sigmoid(x_train.times(weights, len(texts)) + bias) - targets
            logit_diffs = x_original.times(weights, len(swapped)) - x_swapped.times(
                weights, len(swapped)
            )
            pairing_grad = x_original.gradient(
                logit_diffs, num_features
            ) - x_swapped.gradient(logit_diffs, num_features)
            grad = (
                x_train.gradient(errors, num_features)
                + 2 * pairing * pairing_grad
                + l1_penalty
            )
            # Treat the empty text as one extra negative example.
            optimiser.step(
                [grad, errors.sum() + sigmoid(bias)],
                rate=0.3 * (1 - step / _TRAINING_STEPS),
            )
            np.maximum(weights, 0, out=weights)
        return cls(candidates[weights > 0], weights[weights > 0], float(bias[0]))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the columns `score` (0 to 1) and `predicted` (1 if score >= `threshold`, else 0).

        Null and empty texts get the model's minimum score.
        """
        features = self.features
        weights = self.weights
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _extract_features(texts, features).times(weights, len(texts)) + bias
                )
            )

        score = apply_text_udf(predict_proba, "double", sanitize_text())
        predicted = (score >= threshold).cast("int")
        return expand_struct(
            docs, struct(score.alias("score"), predicted.alias("predicted"))
        )


def generate_counterfactuals(
    texts: Sequence[str], groups: Sequence[Sequence[str]] = IDENTITY_GROUPS
) -> tuple[pa.Array, pa.Array]:
    """Return sentences with identity terms, and copies with each term swapped within its group."""
    substitutes = {
        term: [t for t in group if t != term] for group in groups for term in group
    }
    choose = random.Random(0).choice
    word_re = re.compile(r"[^\W_]+")
    sentences = [
        sentence
        for text in map(str.lower, texts)
        if any(term in text for term in substitutes)
        for sentence in re.split(r"[.!?\n]", text)
        if not substitutes.keys().isdisjoint(word_re.findall(sentence))
    ]
    swapped = [
        word_re.sub(lambda m: choose(substitutes.get(m[0]) or [m[0]]), s)
        for s in sentences
    ]
    return pa.array(sentences, pa.string()), pa.array(swapped, pa.string())


def _extract_features(texts: pa.Array, selected_hashes: np.ndarray) -> _SparseFeatures:
    """Build a sparse matrix of log-scaled term counts, with columns in `selected_hashes` order."""
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    row_offset = 0
    for chunk in chunks(texts):
        words = Words.folded(chunk)
        for hashes in _feature_hashes(words.vocabulary):
            rows, feature_ids, counts = _count_by_text(
                words, _index_in(hashes, selected_hashes)
            )
            parts.append((rows + row_offset, feature_ids, np.log2(1 + counts)))
        row_offset += len(chunk)
    return _SparseFeatures(*map(np.concatenate, zip(*parts)))


def _feature_hashes(vocabulary: pa.Array) -> list[np.ndarray]:
    """Hash each word and its prefix stems. A stem's hash is 0 unless the word is longer than it."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    stem_hashes = (
        hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, n), seed=n) * (lengths > n)
        for n in STEM_LENGTHS
    )
    return [hash_strings(vocabulary), *stem_hashes]


def _count_by_text(
    words: Words, vocab_to_feature: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text indices, feature IDs, counts), skipping vocabulary entries mapped to -1."""
    feature_ids = vocab_to_feature[words.ids]
    packed_keys, counts = np.unique(
        (words.owners << 32 | feature_ids)[feature_ids >= 0], return_counts=True
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def _select_features(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return hashes of features significantly overrepresented in toxic texts (at least two)."""
    toxic_texts = texts.filter(pa.array(labels == 1))
    toxic_hashes = [
        h
        for chunk in chunks(toxic_texts)
        for h in _feature_hashes(Words.folded(chunk).vocabulary)
    ]
    if not toxic_hashes:
        return np.empty(0, np.uint64)
    hashes = pc.unique(pa.array(np.concatenate(toxic_hashes))).to_numpy()
    (toxic_freq, doc_freq), row_offset, base_rate = (
        np.zeros((2, len(hashes))),
        0,
        labels.mean(),
    )
    for chunk in chunks(texts):
        rows, feature_ids, _ = _extract_features(chunk, hashes)
        toxic_freq += np.bincount(feature_ids, labels[row_offset + rows], len(hashes))
        doc_freq += np.bincount(feature_ids, minlength=len(hashes))
        row_offset += len(chunk)
    is_significant = toxic_freq - base_rate * doc_freq > _MIN_EVIDENCE * np.sqrt(
        doc_freq * base_rate * (1 - base_rate)
    )
    return hashes[is_significant & (toxic_freq > 1) & (hashes != 0)]
