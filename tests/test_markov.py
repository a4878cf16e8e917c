"""Tests that enrollment probabilities from both solvers satisfy the Markov absorption equations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from ringfence.functions.matching import Contains
from ringfence.operators.markov import absorption_probability
from ringfence.plans.reports.queries import outcome_win_probability
from tests.support.compare import assert_same_rows, database
from tests.support.plain_files import normalize_phone
from tests.support.tables import frame

TRANSITIONS_SCHEMA = "state string, next_state string, count long"


def assert_absorption_probabilities(actual, walks):
    probabilities = {
        None: 0.0,
        **{state: probability for state, _, probability in actual},
    }
    successor_probs = defaultdict(list)
    for walk in walks:
        for state, next_state in pairwise([*walk, None]):
            successor_probs[state].append(probabilities[next_state])
    assert {state: visits for state, visits, _ in actual} == {
        s: len(p) for s, p in successor_probs.items()
    }
    for state, probs in successor_probs.items():
        expected = 1.0 if "matricula" in state else sum(probs) / len(probs)
        assert probabilities[state] == pytest.approx(expected, abs=1e-9)


def test_outcome_probabilities_satisfy_absorption_equations(spark, data_dir):
    walks = defaultdict(list)
    for phone_number, outcome in (
        database(data_dir)
        .sql(
            "SELECT phone_number, disposition_nivel_1 FROM (SELECT DISTINCT * FROM calls) "
            "WHERE wrap_duration > 0 AND start_agent_date NOT NULL AND disposition_nivel_1 NOT NULL "
            "ORDER BY start_agent_date, call_id"
        )
        .fetchall()
    ):
        walks[normalize_phone(phone_number)].append(outcome.strip(" ").lower())
    walks.pop(None, None)
    assert_absorption_probabilities(
        outcome_win_probability(spark, data_dir).collect(), walks.values()
    )


@pytest.mark.parametrize("direct_states", [0, 100])
def test_both_solvers_handle_self_loops_and_dead_ends(spark, direct_states):
    rng = random.Random(2)
    walks = [
        rng.choices(["", "a", "b", "matricula"], k=rng.choice([1] * 9 + [2]))
        for _ in range(300)
    ]
    walks += [["loop"] * 5000 + ["matricula"], ["a", "lost", "lost", "gone"]]
    counts = Counter(
        transition for walk in walks for transition in pairwise([*walk, None])
    )
    transitions_df = frame(
        spark,
        TRANSITIONS_SCHEMA,
        [(*transition, n) for transition, n in counts.items()],
    )
    actual = absorption_probability(
        transitions_df, Contains("matricula"), direct_states
    ).collect()
    assert_absorption_probabilities(actual, walks)
    assert [row.probability for row in actual if row.state in ("lost", "gone")] == [
        0.0,
        0.0,
    ]


@pytest.mark.parametrize(
    "steps, expected", [([], []), ([("a", None, 2)], [("a", 2, 0.0)])]
)
def test_handles_chain_without_target_state(spark, steps, expected):
    assert (
        absorption_probability(
            frame(spark, TRANSITIONS_SCHEMA, steps), Contains("won")
        ).collect()
        == expected
    )


def test_direct_and_distributed_solvers_agree_on_large_slowly_converging_chain(spark):
    rng = random.Random(4)
    walks = [["a", "b"] * 100 + ["matricula"], [f"doomed {n}" for n in range(100)] * 2]
    walks += [
        [
            rng.choice("xyz"),
            f"rare {n}",
            f"rare {n // 2}",
            rng.choice(["x", "matricula"]),
        ]
        for n in range(2_100)
    ]
    counts = Counter(
        transition for walk in walks for transition in pairwise([*walk, None])
    )
    transitions_df = frame(
        spark,
        TRANSITIONS_SCHEMA,
        [(*transition, n) for transition, n in counts.items()],
    )
    direct_rows, distributed_rows = (
        absorption_probability(transitions_df, Contains("matricula"), n).collect()
        for n in (3_000, 400)
    )
    assert_absorption_probabilities(distributed_rows, walks)
    assert_same_rows(distributed_rows, direct_rows)
    probabilities = {state: probability for state, _, probability in distributed_rows}
    assert (
        probabilities["a"] == pytest.approx(1, abs=1e-9)
        and probabilities["doomed 50"] == 0.0
    )
