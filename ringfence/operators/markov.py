"""Absorption probabilities for a Markov chain defined by transition counts.

Uses distributed state elimination: transitions into a state are redirected to its successors, which
preserves every other state's probability. The method is exact, so slowly converging cycles add no
extra cost.
"""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from ringfence.operators.joins import join_lookup
from ringfence.storage import materialize

# At or below this state count, solving a linear system is faster than further elimination.
MAX_DIRECT_SOLVE_STATES = 2_000

# IDs of the two absorbing states. Transient states have non-negative IDs.
_WON, _LOST = -1, -2


def absorption_probability(
    steps: DataFrame,
    is_goal: Callable[[str], Column],
    max_direct_states: int = MAX_DIRECT_SOLVE_STATES,
) -> DataFrame:
    """Return each `state` with its `visits` and `probability` of reaching a goal before the end.

    `steps` has one row per (state, next_state) with its `count`; a null next state ends the walk.
    The counts must come from finite walks, so that the end is reachable from every state. States
    that cannot reach a goal have a probability of exactly 0.
    """
    steps = materialize(steps)
    visit_counts = steps.groupBy("state").agg(F.sum("count").alias("visits"))
    state_id = when(is_goal("state"), _WON).otherwise(monotonically_increasing_id())
    states = materialize(visit_counts.withColumn("target", state_id))
    state_ids = states.select("state", "target")
    indexed = join_lookup(steps, state_ids.toDF("state", "source"), ["state"])
    indexed = join_lookup(
        indexed, state_ids.toDF("next_state", "target"), ["next_state"]
    )
    transitions = _aggregate_transitions(
        indexed.filter(col("source") != _WON).fillna({"target": _LOST})
    )

    eliminated = []
    for seed in count():
        if transitions.select("source").distinct().count() <= max_direct_states:
            break
        eliminated.append(materialize(_select_states_to_eliminate(transitions, seed)))
        transitions = _aggregate_transitions(
            _eliminate_states(transitions, eliminated[-1])
        )

    solved = steps.sparkSession.createDataFrame(_solve_directly(transitions.toArrow()))
    for outgoing in reversed(eliminated):
        by_state = join_lookup(outgoing, solved, ["target"]).groupBy("source")
        probs = by_state.agg(least(F.sum(col("share") * col("probability")), lit(1.0)))
        solved = solved.union(materialize(probs.toDF(*solved.columns)))
    return join_lookup(states, solved, ["target"]).drop("target")


def _aggregate_transitions(transitions: DataFrame) -> DataFrame:
    """Sum counts per (source, target), dropping self-loops as they do not affect absorption."""
    non_loops = transitions.filter(col("source") != col("target"))
    return materialize(
        non_loops.groupBy("source", "target").agg(F.sum("count").alias("count"))
    )


def _select_states_to_eliminate(transitions: DataFrame, seed: int) -> DataFrame:
    """Select the states that are cheaper to eliminate than all their neighbours.

    Returns their outgoing transitions, each with its probability as `share`. The states form an
    independent set, so they can be eliminated together. The cost is in-degree times out-degree,
    the number of replacement transitions. Eliminating low-degree states first avoids the fan-out
    of high-degree ones.
    """
    endpoints = transitions.selectExpr(
        "stack(2, source, true, target, false) AS (state, leaves)"
    )
    cost = struct(
        (count_if("leaves") * count_if(~col("leaves"))).alias("new_moves"),
        xxhash64(lit(seed), "state").alias("lot"),
    )
    costs = endpoints.filter(col("state") >= 0).groupBy("state").agg(cost)
    with_costs = join_lookup(transitions, costs.toDF("source", "own"), ["source"])
    with_costs = join_lookup(
        with_costs, costs.toDF("target", "other"), ["target"], "inner"
    )
    deferred = with_costs.selectExpr(
        "if(own > other, source, target) AS source"
    ).distinct()
    totals = transitions.groupBy("source").agg(F.sum("count").alias("total"))
    outgoing = join_lookup(
        transitions, totals.join(deferred, "source", "left_anti"), ["source"], "inner"
    )
    return outgoing.select(
        "source", "target", (col("count") / col("total")).alias("share")
    )


def _eliminate_states(transitions: DataFrame, outgoing: DataFrame) -> DataFrame:
    remaining = join_lookup(
        transitions, outgoing.select("source").distinct(), ["source"], "left_anti"
    )
    return join_lookup(
        remaining, outgoing.toDF("target", "beyond", "share"), ["target"]
    ).selectExpr(
        "source",
        "coalesce(beyond, target) AS target",
        "count * coalesce(share, 1) AS count",
    )


def _solve_directly(transitions: pa.Table) -> pa.Table:
    source, target, counts = (
        transitions[name].to_numpy() for name in ("source", "target", "count")
    )
    states = np.union1d(source, [_LOST, _WON])
    count_matrix = np.zeros((len(states), len(states)))
    count_matrix[np.searchsorted(states, source), np.searchsorted(states, target)] = (
        counts
    )

    # Exclude states that cannot reach a goal so that their probability is exactly 0.
    reaches_goal = np.zeros(len(states), bool)
    frontier = states == _WON
    while frontier.any():
        frontier = count_matrix[:, frontier].any(axis=1) & ~reaches_goal
        reaches_goal |= frontier
    transition_probs = count_matrix[reaches_goal] / count_matrix[reaches_goal].sum(
        axis=1, keepdims=True
    )
    probability = (states == _WON).astype(float)
    system = np.eye(len(transition_probs)) - transition_probs[:, reaches_goal]
    probability[reaches_goal] = np.linalg.solve(
        system, transition_probs @ probability
    ).clip(0, 1)
    return pa.table({"target": states, "probability": probability})
