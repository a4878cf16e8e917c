import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ringfence.llm.jaccard import JaccardJoin
from ringfence.llm.prefix_filter import SimilarityConfig, Tile, choose_required_matches
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents,
    prose,
    with_clashing_columns,
    random_words,
)
from tests.support.compare import assert_same_rows


def shingles(text: str, width: int) -> frozenset:
    words = text.encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_clusters(texts: list[str], similarity: SimilarityConfig):
    """Return the shingle sets, similar pairs and minimum ID in each text's connected component."""
    sets = [shingles(t, similarity.width) for t in texts]
    threshold = Fraction(*similarity.ratio)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    component_ids = list(range(len(sets)))
    while unmerged_pairs := [
        (a, b) for a, b in pairs if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sets, pairs, component_ids


def make_near_duplicate_texts() -> list[str]:
    """Generate edit chains, a large group of matches and near misses, and one-third exact duplicates."""
    rng, texts = random.Random(3), []
    for chain_id in range(25):
        words = random_words(rng.choice([2, 8, 30, 60, 120]), chain_id)
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            edit_start = rng.randrange(len(words) + 1)
            words[edit_start : edit_start + rng.randint(0, 1)] = random_words(
                rng.randint(0, 2), len(texts)
            )
    for variant in range(90):
        words = random_words(110, 99)
        for position in rng.sample(range(len(words)), rng.randint(1, 3)):
            words[position] = f"edit{variant % 40}"
        texts.append(" ".join(words))
    texts += [texts[-1].upper()] * (len(texts) // 2)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, slice_weight",
    [
        (SimilarityConfig(4, 0.85), 1 << 20),
        (SimilarityConfig(4, 0.85), 12_000),
        (SimilarityConfig(1, 0.5), 30_000),
    ],
)
def test_groups_and_links_match_brute_force(spark, similarity, slice_weight):
    texts = make_near_duplicate_texts()
    sets, pairs, component_ids = brute_force_clusters(texts, similarity)
    join = JaccardJoin(make_documents(spark, texts), similarity, 15_000, slice_weight)

    groups = join.groups().select("doc_id", "n_shingles", "component_id").collect()
    assert_same_rows(groups, zip(range(len(texts)), map(len, sets), component_ids))
    set_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    assert_same_rows(
        join.membership().select("doc_id", "set_id").collect(), enumerate(set_ids)
    )
    expected = [(a, b) for a, b in pairs if (set_ids[a], set_ids[b]) == (a, b)]
    assert_same_rows(join.links().collect(), expected)


def test_handles_edge_case_rows_threshold_boundary_and_long_text(spark):
    words = [f"w{n}" for n in range(24)]
    long_text = prose(60_000, 1)
    rows = [
        *((n, " ".join(words[:size])) for n, size in ((1, 23), (2, 20), (3, 17))),
        *(
            (4, long_text),
            (5, f"{long_text} and more"),
            (None, "TWICE the  same row"),
            (6, "Éa"),
            (7, "éa"),
        ),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, *EDGE_CASE_ROWS]), "component_id"
    )
    join = JaccardJoin(docs, SimilarityConfig(4, 0.85))

    groups = join.groups().collect()
    expected_components = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
        (None, 9004),
        (6, 6),
        (7, 7),
    ]
    expected = [
        *expected_components,
        *((doc_id, doc_id) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert_same_rows([(row.doc_id, row.component_id) for row in groups], expected)
    assert all(row.n_shingles == len(shingles(row.text or "", 4)) for row in groups)
    assert_clashing_columns_kept(groups)

    deduplicated = join.survivors()
    assert deduplicated.columns == docs.columns
    expected_ids = [
        (1,),
        (3,),
        (4,),
        (6,),
        (7,),
        *((doc_id,) for doc_id, _ in set(EDGE_CASE_ROWS)),
    ]
    assert_same_rows([(row.doc_id,) for row in deduplicated.collect()], expected_ids)


def test_empty_table(spark):
    groups = JaccardJoin(make_documents(spark, [])).groups()
    assert groups.columns == ["doc_id", "text", "n_shingles", "component_id"]
    assert groups.collect() == []


def test_prefix_extends_over_rare_shingles_only():
    assert (
        choose_required_matches(np.array([1] * 10 + [3] * 6 + [10_000] * 84), prefix=16)
        == 1
    )
    assert (
        choose_required_matches(np.array([1] * 10 + [3] * 9 + [10_000] * 81), prefix=16)
        == 4
    )


@pytest.mark.parametrize("matches, candidates", [(1, [1, 2]), (2, [1])])
def test_requiring_more_matches_prunes_candidates(matches, candidates):
    shared = [[*range(10)], [*range(1, 10), 10], [2, *range(20, 29)]]
    columns = dict(
        shared=shared, n_shingles=[10] * 3, prefix=[3] * 3, matches=[matches] * 3
    )
    actual = Tile(pa.table(columns), (4, 5)).candidates(
        0, np.array([False, True, True])
    )
    assert actual.tolist() == candidates
