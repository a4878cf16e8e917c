"""Connected components by randomised contraction.

Every node merges into the neighbour with the lowest hash, which removes a constant fraction of the
nodes per iteration on any graph (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Even a long chain therefore converges in a logarithmic number of iterations.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from ringfence.operators.joins import join_lookup
from ringfence.storage import materialize

# At or below this edge count, union-find in a single task is faster than further contraction.
MAX_LOCAL_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Compute (node, component) rows from undirected edges (a, b) between integer nodes.

    Each component is identified by one of its nodes. Nodes with no edge to another are omitted.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    for seed in count():
        if edges.count() <= max_local_edges:
            break
        leaders = materialize(_choose_leaders(edges, seed))
        contractions.append(leaders)
        edges = materialize(
            _normalize_edges(_relabel(_relabel(edges, "a", leaders), "b", leaders))
        )

    components = edges.coalesce(1).mapInArrow(_union_find, "node long, component long")
    for leaders in reversed(contractions):
        components = _relabel(leaders, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    leader = min_by("choice", xxhash64(lit(seed), "choice"))
    return candidates.groupBy("node").agg(leader.alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, if it has one."""
    labelled = join_lookup(df, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(n) for n in parent]}
        )
