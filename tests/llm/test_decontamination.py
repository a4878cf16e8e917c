import random

import pytest

from ringfence.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents,
    prose,
    with_clashing_columns,
    random_words,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import frame


def make_benchmark(spark, rows):
    return frame(spark, "item_id long, text string", rows)


def brute_force_contamination(
    doc_words: list[str], items: list[list[str]]
) -> tuple[bool, int, list[int]]:
    leaked_positions, matched_ids = set(), set()
    for item_id, item in enumerate(items):
        size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
        for doc_start in range(len(doc_words) - size + 1 if size >= 8 else 0):
            for item_start in range(len(item) - size + 1):
                if (
                    sum(
                        doc_words[doc_start + n] != item[item_start + n]
                        for n in range(size)
                    )
                    <= max_mismatches
                ):
                    leaked_positions.update(range(doc_start, doc_start + size))
                    matched_ids.add(item_id)
    return bool(matched_ids), len(leaked_positions), sorted(matched_ids)


@pytest.mark.parametrize("limits", [{}, {"max_filter_bits": 64}, {"crowd": 0}], ids=str)
def test_matches_brute_force_including_saturated_filter_and_frequent_seeds(
    spark, limits
):
    rng = random.Random(2)
    items = [random_words(size, 900 + size) for size in (7, 8, 12, 13, 14, 30)]
    texts = []
    for n in range(300):
        passage = rng.choice(items)[rng.choice([0, 0, 0, 1, 10]) :]
        for position in rng.sample(
            range(len(passage)), min(rng.randint(0, 4), len(passage))
        ):
            passage[position] = "swapped"
        texts.append(
            [
                *random_words(rng.choice([0, 1, 15]), n),
                *passage,
                *random_words(n % 3, -n),
            ]
        )
    docs = make_documents(spark, map(" ".join, texts))
    benchmark = make_benchmark(spark, [*enumerate(map(" ".join, items))])
    result = find_contamination(docs, benchmark, **limits)
    expected = [
        (n, *brute_force_contamination(doc_words, items))
        for n, doc_words in enumerate(texts)
    ]
    assert 50 < sum(row[1] for row in expected) < 250
    columns = "doc_id", "contaminated", "n_leaked_words", "item_ids"
    assert_same_rows(result.select(*columns).collect(), expected)


def test_shared_template_alone_is_not_contamination(spark):
    template = "which of the following is the best answer"
    suffixes = [" ".join(f"w{n}x{k}" for k in range(5)) for n in range(600)]
    benchmark = make_benchmark(
        spark, [(n, f"{template} {suffix}") for n, suffix in enumerate(suffixes)]
    )
    texts = [
        f"{template} {prose(20, 1)}",
        f"{template} {suffixes[7].replace('x3', 'changed')}",
    ]
    result = find_contamination(make_documents(spark, texts), benchmark).select(
        "doc_id", "item_ids"
    )
    assert_same_rows(result.collect(), [(0, []), (1, [7])])


@pytest.mark.parametrize("limits", [{}, {"crowd": 3}], ids=str)
def test_reports_all_items_sharing_a_leaked_passage(spark, limits):
    shared = random_words(40, 1)
    items = [
        [*random_words(3, 100 + n), *shared, *random_words(3, 200 + n)]
        for n in range(6)
    ]
    items += [
        [*random_words(3, 300 + n), *shared[:13], *random_words(3, 400 + n)]
        for n in range(6)
    ]
    items += [shared[:9], [*shared[:5], "swapped", *shared[6:13]]]
    altered = [*shared[:2], "changed", "twice", *shared[4:13]]
    texts = [
        shared,
        shared[:13],
        shared[14:27],
        altered,
        items[4],
        shared[:12],
        shared[20:32],
    ]
    benchmark = make_benchmark(spark, [*enumerate(map(" ".join, items))])
    result = find_contamination(
        make_documents(spark, map(" ".join, texts)), benchmark, **limits
    )
    expected = [
        (n, *brute_force_contamination(doc_words, items))
        for n, doc_words in enumerate(texts)
    ]
    assert expected[0][3] == list(range(len(items)))
    columns = "doc_id", "contaminated", "n_leaked_words", "item_ids"
    assert_same_rows(result.select(*columns).collect(), expected)


def test_handles_casing_punctuation_long_texts_and_edge_case_rows(spark):
    item, null_id_item = prose(20, 1), prose(20, 2)
    leaks = [
        (1, item.upper().replace(" ", "!! ")),
        (None, null_id_item),
        *[(2, item)] * 2,
    ]
    leaks.append((9005, f"{prose(100_000, 3)} {item}"))
    benchmark = make_benchmark(
        spark,
        [(8, item), (5, item), (5, item), (None, null_id_item), *EDGE_CASE_ROWS[:-1]],
    )
    docs = with_clashing_columns(
        make_documents(spark, [*leaks, *EDGE_CASE_ROWS]), "contaminated", "item_ids"
    )

    rows = find_contamination(docs, benchmark).collect()
    expected = [(doc_id, True, 20, [5, 8] if doc_id else []) for doc_id, _ in leaks]
    expected += [(doc_id, False, 0, []) for doc_id, _ in EDGE_CASE_ROWS]
    actual = [
        (row.doc_id, row.contaminated, row.n_leaked_words, row.item_ids) for row in rows
    ]
    assert_same_rows(actual, expected)
    assert_clashing_columns_kept(rows)
    assert_same_rows(
        drop_contaminated(docs, benchmark).select("doc_id", "text").collect(),
        EDGE_CASE_ROWS,
    )


def test_empty_tables(spark):
    text = prose(30, 1)
    result = find_contamination(
        make_documents(spark, [text]), make_benchmark(spark, [])
    )
    assert not result.first().contaminated
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, text)])
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError):
        OverlapConfig(masks=("#######",))
    with pytest.raises(ValueError):
        OverlapConfig(substitutions=3)
