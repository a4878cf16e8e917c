import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from ringfence.llm.isolation_forest import IsolationForest
from ringfence.llm.quality_ranking import QualityRanker
from ringfence.llm.quality_rules import QualityRules
from ringfence.llm.text_statistics import count
from ringfence.llm.training import (
    get_valid_labels,
    compute_labelled_values,
    sample_texts,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents,
    junk,
    make_labels,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import frame

QUALITY_LABELS = [int(n % 10 != 0) for n in range(600)]
TEXTS = [
    (prose if label else junk)(30 + n % 170, n)
    for n, label in enumerate(QUALITY_LABELS)
]
NUM_LABELLED = 400


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(spark, TEXTS), make_labels(
        spark, "quality", [*enumerate(QUALITY_LABELS[:NUM_LABELLED])]
    )


def plain_counts(text: str) -> tuple[int, ...]:
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_chars, num_symbols = len(b"".join(words).decode()), sum(
        map(text.count, "#*$%&|<>")
    )
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"a#é \n\r\x0b\x1c 😀", "a b c d ", "a\n"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_reference_implementation(texts):
    texts += [text * 4 for text in texts]
    counts = count(pa.array(texts))
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert [*zip(*(counts[name] for name in names))] == [*map(plain_counts, texts)]


def test_isolation_forest_detects_outliers_even_on_constant_feature():
    points = np.column_stack(
        [np.random.default_rng(0).normal(size=(500, 2)), np.zeros(500)]
    )
    forest = IsolationForest.fit(points)
    assert (
        forest.score(np.array([[9.0, 0, 0], [0, 0, 9.0]])).min()
        > forest.score(points).max()
    )


def test_rules_classify_unlabelled_documents(spark, corpus):
    rules = QualityRules.fit(*corpus)
    predictions = dict(rules.apply(corpus[0]).select("doc_id", "kept").collect())
    assert (
        np.mean(
            [
                predictions[n] == QUALITY_LABELS[n]
                for n in range(NUM_LABELLED, len(QUALITY_LABELS))
            ]
        )
        >= 0.99
    )

    # Boundary case: 18 repeated words out of 60 is exactly 30%.
    repeated = [f"{prose(9, 1)} {prose(size, 2)} {prose(9, 1)}" for size in (41, 42)]
    texts = [prose(19, 1), prose(20, 1), *repeated, prose(200_000, 3)]
    docs = with_clashing_columns(
        make_documents(spark, [*texts, *EDGE_CASE_ROWS]), "kept", "n_words"
    )
    rows = rules.apply(docs).collect()
    expected_failed = [True, False, True, False, False] + [True] * len(EDGE_CASE_ROWS)
    assert [(row.base_failed, row.kept) for row in rows] == [
        (failed, not failed) for failed in expected_failed
    ]
    assert_clashing_columns_kept(rows)
    assert [row.kept for row in rules.keep(docs).collect()] == ["mine"] * 3


def test_ranker_classifies_unlabelled_documents(spark, corpus):
    ranker = QualityRanker.fit(*corpus)
    rows = ranker.score(corpus[0], threshold=0.3).collect()
    assert [
        row.predicted for row in rows
    ] == QUALITY_LABELS and ranker.quantile == pytest.approx(0.1)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)

    docs = with_clashing_columns(
        make_documents(spark, [prose(200_000, 1), *EDGE_CASE_ROWS]), "score"
    )
    rows = ranker.score(docs).collect()
    assert rows[0].predicted == 1 and rows[1].merit == rows[2].merit == 0
    assert len(rows) == 1 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert_clashing_columns_kept(rows)


def test_ranker_learns_pairwise_preferences_and_applies_quantile_threshold(spark):
    def make_noisy_text(noise_level: int, seed: int) -> str:
        return f"{prose(100 - noise_level, seed)} {junk(noise_level, 3 * seed)}"

    noise_levels = [sorted(random.Random(n).sample(range(100), 2)) for n in range(300)]
    pairs = [
        (make_noisy_text(low, n), make_noisy_text(high, -n))
        for n, (low, high) in enumerate(noise_levels)
    ]
    preferences = frame(spark, "better string, worse string", [*pairs, (None, None)])
    docs = make_documents(
        spark, [make_noisy_text(level, 1000 + level) for level in range(100)]
    )
    rows = (
        QualityRanker.fit_preferences(preferences)
        .at_quantile(docs, 0.25)
        .score(docs)
        .collect()
    )
    assert np.corrcoef([row.merit for row in rows], range(100))[0, 1] < -0.97
    assert sum(row.predicted for row in rows) == 75


@pytest.mark.parametrize("texts", [[], TEXTS[:20]])
def test_only_fixed_rules_apply_when_a_label_class_is_missing(spark, texts):
    docs = make_documents(spark, texts)
    labels = make_labels(
        spark, "quality", [(1, 1), (2, None), (None, 0), (3, 0), (3, 1), (999, 0)]
    )
    assert QualityRules.fit(docs, labels).keep(docs).count() == len(texts)
    assert QualityRanker.fit(docs, labels).score(docs).filter(
        "predicted = 1"
    ).count() == len(texts)


def test_joins_labels_to_documents_with_and_without_broadcast(corpus):
    docs = corpus[0]
    valid_labels = get_valid_labels(corpus[1], "quality")
    for threshold in (0, NUM_LABELLED):
        labelled_df = compute_labelled_values(
            docs, valid_labels, length("text"), broadcast_labels=threshold
        )
        assert_same_rows(
            labelled_df.collect(), zip(map(len, TEXTS), QUALITY_LABELS[:NUM_LABELLED])
        )


def test_sample_is_bounded_and_independent_of_partitioning(corpus):
    texts = corpus[0].select("text")
    assert sample_texts(texts, 50) == sample_texts(
        texts.union(texts).repartition(5), 50
    )
    assert (
        0
        < sum(map(len, sample_texts(texts, 50, max_bytes=3_000)["text"].to_pylist()))
        <= 3_000
    )
