"""Tests for the toxicity model. Sentences are synthetic and use mild insults in place of abuse."""

import pytest

from ringfence.llm.toxicity import ToxicityModel, generate_counterfactuals
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents,
    make_labels,
    prose,
    with_clashing_columns,
)

INSULTS = "nitwit dunce oaf blockhead".split()


@pytest.fixture(scope="module")
def biased(spark):
    """Build a corpus where an identity term appears only in toxic texts, some with no insult."""
    labels = [int(n % 4 == 0) for n in range(600)]
    remarks = [
        f"That gay {INSULTS[n % 16 // 4] if n % 5 else 'one'} again."
        for n in range(600)
    ]
    texts = [f"{prose(25, n)} {remarks[n] * label}" for n, label in enumerate(labels)]
    return make_documents(spark, texts), make_labels(
        spark, "toxic", [*enumerate(labels)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.fit(*biased)


def score_texts(spark, model, texts) -> list[float]:
    return [row.score for row in model.score(make_documents(spark, texts)).collect()]


def test_counterfactual_pairing_debiases_neutral_identity_mentions(
    spark, biased, model
):
    mentions = ["My neighbour is gay.", "My neighbour is straight."]
    target_score, control_score = score_texts(
        spark, ToxicityModel.fit(*biased, pairing=0), mentions
    )
    assert target_score > 5 * control_score
    target_score, control_score = score_texts(spark, model, mentions)
    assert target_score < 0.05 and target_score == pytest.approx(control_score, rel=0.2)


def test_detects_abuse_at_end_of_long_text(spark, model):
    clean_text = prose(200_000, 1)
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, f"{clean_text} THAT straight Nitwit!! Again"]
    )
    assert clean_score < 0.5 < toxic_score


def test_counterfactuals_swap_only_whole_words_within_a_group():
    sentences, swapped = generate_counterfactuals(
        ["A manual. One Man, one woman! Nothing"]
    )
    assert sentences.to_pylist() == [" one man, one woman"]
    assert swapped.to_pylist() == [" one woman, one man"]


def test_predicts_non_toxic_for_edge_case_rows(spark, model):
    rows = model.score(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS), "score")
    ).collect()
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_ROWS)
    assert 0 < rows[0].score == rows[1].score == min(row.score for row in rows)
    assert_clashing_columns_kept(rows)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_predicts_non_toxic_without_positive_labels(spark, rows):
    docs = make_documents(spark, rows)
    labels = [(9001, 0), (9002, None), (None, 1), (9004, 0), (9004, 1)]
    scored_df = ToxicityModel.fit(docs, make_labels(spark, "toxic", labels)).score(docs)
    assert [row.predicted for row in scored_df.collect()] == [0] * len(rows)
