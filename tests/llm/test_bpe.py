import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ringfence.llm.bpe import SPLIT_PATTERN, Merges, Tokenizer, merge_pieces, read_ranks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.support.tables import frame

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, read_ranks())


def pack_token_ids(ids) -> bytes:
    return b"".join(token_id.to_bytes(4, "little") for token_id in ids)


def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer):
    rng = random.Random(0)
    fragments = [*"aeth sS'\n\t\r1٣.é中😀  \x1c\x85́", "'ll", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(400)]
    texts += [
        prose(100_000, 1),
        "a" * 9_999,
        " " * 3_000,
        "".join(rng.choices("theran", k=9_000)),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*texts, *EDGE_CASE_ROWS]), "n_tokens"
    )
    encoded = tokenizer.encode(tokenizer.round_trip(docs))
    rows = encoded.withColumn("from_ids", tokenizer.decode("token_ids")).collect()

    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    for row in rows:
        ids = reference_encoding.encode_ordinary(row.text or "")
        assert (row.token_ids, row.n_tokens, row.packed_ids) == (
            ids,
            len(ids),
            pack_token_ids(ids),
        )
        assert row.decoded == row.from_ids == (row.text or "").encode()
    assert_clashing_columns_kept(rows)


def test_null_and_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = frame(
        spark, "ids array<int>", [([64],), (None,), ([],), ([64, None],), ([99_999],)]
    )
    decoded = [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()]
    assert decoded == [b"a", None, b"", None, None]


def test_empty_table(spark, tokenizer):
    encoded = tokenizer.encode(make_documents(spark, []))
    assert (
        encoded.columns == ["doc_id", "text", "token_ids", "n_tokens"]
        and not encoded.collect()
    )


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError):
        Tokenizer(spark, {b"a": 0})


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=15),
    st.lists(st.text("ab", min_size=1, max_size=16), min_size=1, max_size=5),
)
def test_merges_leftmost_lowest_rank_pair_first(tokens, pieces):
    ranks = BYTE_VOCAB | {token.encode(): 256 + n for n, token in enumerate(tokens)}

    def brute_force_merge(piece: bytes) -> bytes:
        parts = [bytes([byte]) for byte in piece]
        while pairs := [
            (ranks[a + b], n)
            for n, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            n = min(pairs)[1]
            parts[n : n + 2] = [parts[n] + parts[n + 1]]
        return pack_token_ids(ranks[part] for part in parts)

    pieces = [piece.encode() for piece in pieces]
    assert merge_pieces(pieces, 16, Merges.of(ranks)) == [
        *map(brute_force_merge, pieces)
    ]
