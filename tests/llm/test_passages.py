import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ringfence.llm import count_min
from ringfence.llm.blocks import Blocks, pack_records, build_records, unpack_records
from ringfence.llm.corpus import select_keyed_text
from ringfence.llm.passages import remove_repeated_passages
from ringfence.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents,
    prose,
    with_clashing_columns,
    random_words,
)
from tests.support.compare import assert_same_rows


def brute_force_passages(texts: list[str], width: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        words, removed_indices = text.encode().split(), set()
        for start in range(len(words) - width + 1):
            if (ngram := tuple(words[start : start + width])) in seen:
                removed_indices.update(range(start, start + width))
            seen.add(ngram)
        remaining_words = [
            word for n, word in enumerate(words) if n not in removed_indices
        ]
        results.append((doc_id, remaining_words, len(words), len(removed_indices)))
    return results


@pytest.mark.parametrize("width, block_bytes", [(3, 1 << 20), (20, 20_000)])
def test_matches_brute_force(spark, width, block_bytes):
    rng = random.Random(1)
    passages = [prose(size, size) for size in (19, 20, 21, 70)]
    texts = [
        "\n".join(
            [
                prose(rng.randint(0, 60), 100 + n),
                *rng.sample(passages, rng.randint(0, 2)),
            ]
        )
        for n in range(150)
    ]
    texts += [texts[7]] * 75 + ["ho " * 50, f" {prose(30_000, 5)}\t" * 2]
    rows = remove_repeated_passages(
        make_documents(spark, texts), width, block_bytes
    ).collect()
    actual = [
        (row.doc_id, row.text.encode().split(), row.n_words, row.n_removed)
        for row in rows
    ]
    assert_same_rows(actual, brute_force_passages(texts, width))


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " x\ty\n\na b\nc  z \n", "a b c "]
    deduped_df = remove_repeated_passages(
        make_documents(spark, texts), width=3
    ).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == ["a b c", " x\ty\n\nz \n", ""]


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (None, "twice the same row again")])
    rows = remove_repeated_passages(
        with_clashing_columns(docs, "n_words"), width=4
    ).collect()
    expected = [
        (n, text or "", len((text or "").encode().split()), 0)
        for n, text in EDGE_CASE_ROWS
    ]
    actual = [(row.doc_id, row.text, row.n_words, row.n_removed) for row in rows]
    assert_same_rows(actual, [*expected, (None, "again", 5, 4)])
    assert_clashing_columns_kept(rows)


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    text = prose(30, 1)
    docs = make_documents(spark, [(1, f"{text} more"), *[(None, text)] * 3_000])
    assert Blocks(select_keyed_text(docs), block_bytes=10_000).collapsed
    deduped_df = remove_repeated_passages(docs, block_bytes=10_000)
    assert Counter(deduped_df.collect()) == {
        (1, f"{text} more", 31, 0): 1,
        (None, "", 30, 30): 3_000,
    }


def test_empty_table(spark):
    deduped_df = remove_repeated_passages(make_documents(spark, []))
    assert (
        deduped_df.columns == ["doc_id", "text", "n_words", "n_removed"]
        and deduped_df.collect() == []
    )


def test_reuses_one_text_shuffle_across_three_passes(spark):
    deduped_df = remove_repeated_passages(make_documents(spark, [prose(50, 1)] * 3))
    deduped_df.collect()
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReusedExchange") == 2 and "ENSURE_REQUIREMENTS" not in plan


def test_count_min_sketch_never_underestimates_and_has_few_false_positives(spark):
    texts = [
        " ".join([*random_words(200, n), *(f"u{n}x{k}" for k in range(300))])
        for n in range(60)
    ]
    blocks = Blocks(select_keyed_text(make_documents(spark, texts)), block_bytes=15_000)
    num_shards = blocks.count

    def estimate_word_counts(rows: pa.Table, messages: pa.Table) -> pa.Table:
        words = Words.split(rows["text"].combine_chunks())
        estimates = count_min.estimate_counts(
            words.hashes(), messages, num_shards
        ).astype(np.int64)
        return pa.table(
            {"word": words.vocabulary.take(words.ids), "estimate": estimates}
        )

    sketch = count_min.build_sketch(blocks, lambda block: Words.split(block).hashes())
    actual = (
        blocks.rescan(sketch, estimate_word_counts, "word string, estimate long")
        .distinct()
        .collect()
    )
    exact_counts = Counter(" ".join(texts).split())
    assert len(actual) == len(exact_counts)
    assert all(estimate >= exact_counts[word] for word, estimate in actual)
    assert (
        np.mean([estimate > 1 for word, estimate in actual if exact_counts[word] == 1])
        < 0.01
    )


@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.booleans(), st.integers(0, 3))
    )
)
def test_pack_and_unpack_records_round_trip(rows):
    dtype = np.dtype([("number", "<i8"), ("flag", "?")])
    numbers, flags, targets = np.array(rows, np.int64).reshape(-1, 3).T
    unpacked, senders = unpack_records(
        pack_records(build_records(dtype, numbers, flags), targets, 7), dtype
    )
    assert unpacked.tolist() == [
        row[:2] for row in sorted(rows, key=lambda row: row[2])
    ]
    assert senders.tolist() == [7] * len(rows)
