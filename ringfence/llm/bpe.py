"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

Each piece of text starts as single bytes, and the leftmost adjacent pair with the lowest rank is
merged until no pair has a rank. A segment tree over the byte positions holds that pair at its root,
and each merge updates three leaves, so a piece of n bytes takes O(n log n) time. Pieces of similar
length are batched as the rows of one array so that merging is vectorized.
"""

import base64
import os
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size, struct

from ringfence.llm.corpus import (
    apply_text_udf,
    struct_array,
    sanitize_text,
    expand_struct,
)
from ringfence.llm.words import list_array, sizes_to_offsets, concat_ranges

# Pre-tokenizer for the 50k vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
# Each task clears its token id cache once it exceeds either of these limits.
MAX_CACHED_PIECES = 400_000
MAX_CACHE_BYTES = 16 << 20

_NO_PAIR = np.iinfo(np.int64).max


class Merges(NamedTuple):
    """Token id lookups for single bytes and for merged pairs (keyed by `left << 32 | right`)."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Merges":
        merge_rules = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = np.array([*merge_rules, (_NO_PAIR, 0)]).T.copy()
        return cls(
            np.array([ranks[bytes([byte])] for byte in range(256)]), pairs, merged
        )

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return segment tree leaf values that order pairs by rank, then by position."""
        keys = left << 32 | right
        index = np.searchsorted(self.pairs, keys)
        return np.where(
            self.pairs[index] == keys, self.merged[index] << 32 | positions, _NO_PAIR
        )


class SegmentTrees:
    """One min segment tree per row of `leaves`, whose width must be a power of two."""

    def __init__(self, leaves: np.ndarray):
        self._width = level = leaves.shape[1]
        self._shifts = np.arange(self._width.bit_length())[:, None]
        nodes = np.hstack([leaves, leaves])
        while level := level // 2:
            children = nodes[:, 2 * level : 4 * level]
            nodes[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def minima(self, rows: np.ndarray) -> np.ndarray:
        return self._nodes[rows * 2 * self._width + 1]

    def update(
        self, rows: np.ndarray, positions: np.ndarray, values: np.ndarray | int
    ) -> None:
        """Set one leaf per row and recompute its ancestors. `rows` must be distinct."""
        offsets = rows * 2 * self._width
        path = (positions + self._width) >> self._shifts
        candidates = np.empty_like(path)
        candidates[0], candidates[1:] = values, self._nodes[offsets + (path[:-1] ^ 1)]
        self._nodes[offsets + path] = np.minimum.accumulate(candidates)


def merge_pieces(pieces: list[bytes], width: int, merges: Merges) -> list[bytes]:
    """Encode each piece (at most `width` bytes) as packed little-endian 32-bit token ids."""
    rows = np.arange(len(pieces))
    positions = np.arange(width + 1)
    # The last column is a sentinel for both ends: past the last byte and, as -1, before the first.
    ids = np.full((len(pieces), width + 1), -1)
    flat_indices = concat_ranges(
        rows * (width + 1), np.fromiter(map(len, pieces), np.int64)
    )
    ids.ravel()[flat_indices] = merges.byte_ids[
        np.frombuffer(b"".join(pieces), np.uint8)
    ]
    prev_pos, next_pos = (
        np.tile(positions + step, (len(pieces), 1)) for step in (-1, 1)
    )
    trees = SegmentTrees(merges.leaves(ids[:, :-1], ids[:, 1:], positions[:-1]))

    while len(rows := rows[trees.minima(rows) != _NO_PAIR]):
        merged, left = np.divmod(trees.minima(rows), 1 << 32)
        right = next_pos[rows, left]
        before = prev_pos[rows, left]
        after = next_pos[rows, right]
        ids[rows, left], ids[rows, right] = merged, -1
        next_pos[rows, left], prev_pos[rows, after] = after, left
        trees.update(rows, right, _NO_PAIR)
        trees.update(rows, left, merges.leaves(merged, ids[rows, after], left))
        trees.update(
            rows, before % width, merges.leaves(ids[rows, before], merged, before)
        )

    data = ids[ids >= 0].astype("<i4").tobytes()
    offsets = (4 * sizes_to_offsets((ids >= 0).sum(axis=1))).tolist()
    return [data[start:end] for start, end in zip(offsets, offsets[1:])]


class _Encoder:
    """Per-task text encoder that caches token ids to avoid re-merging repeated pieces."""

    def __init__(self, tables, pattern: str):
        self._tables = tables
        self._split = regex.compile(pattern)
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._memo) > MAX_CACHED_PIECES or self._memo_bytes > MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        pieces_by_text = [self._split.findall(text) for text in texts.to_pylist()]
        self._learn(set().union(*pieces_by_text).difference(self._memo))
        encoded = [
            b"".join(map(self._memo.__getitem__, pieces)) for pieces in pieces_by_text
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) // 4)
        return list_array(offsets, np.frombuffer(b"".join(encoded), "<i4"))

    def _learn(self, pieces: Iterable[str]) -> None:
        ranks, *merges = self._tables.value
        by_width = defaultdict(dict)
        for piece in pieces:
            data = piece.encode()
            self._memo_bytes += len(data)
            if data in ranks:
                self._memo[piece] = ranks[data].to_bytes(4, "little")
            else:
                by_width[1 << (len(data) - 1).bit_length()][piece] = data
        for width, batch in by_width.items():
            self._memo.update(
                zip(batch, merge_pieces([*batch.values()], width, Merges(*merges)))
            )


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file of "<base64 token> <rank>" lines. Defaults to RANK_FILE in $TOKENIZER_DIR."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    entries = map(bytes.split, filter(None, lines))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Tokenizer:
    """BPE tokenizer that broadcasts its fixed-size vocabulary, which must cover all 256 bytes."""

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self._pattern = pattern
        self._tables = spark.sparkContext.broadcast((ranks, *Merges.of(ranks)))
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add token_ids and n_tokens, without special tokens. Null or empty text has no tokens."""
        ids = apply_text_udf(
            _Encoder(self._tables, self._pattern), "array<int>", sanitize_text()
        )
        n_tokens = size(ids).cast("long")
        return expand_struct(
            docs, struct(ids.alias("token_ids"), n_tokens.alias("n_tokens"))
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null list or any null or unknown id yields null."""
        tokens = self._tokens

        @arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return _decode(tokens, id_lists)

        return decode_batch(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, using half as many Python workers as separate passes.

        Adds n_tokens, packed_ids (little-endian 32-bit integers, the format that training jobs
        memory-map) and the `decoded` bytes. These are zero or empty for null or empty text.
        """
        encode = _Encoder(self._tables, self._pattern)
        tokens = self._tokens

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            counts = np.diff(_list_offsets(ids))
            decoded = _decode(tokens, ids)
            return struct_array(
                n_tokens=counts, packed_ids=_lists_to_binary(ids), decoded=decoded
            )

        schema = "n_tokens long, packed_ids binary, decoded binary"
        return expand_struct(
            docs, apply_text_udf(encode_and_decode, schema, sanitize_text())
        )


def _decode(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    joined = pc.binary_join(list_array(_list_offsets(id_lists), token_bytes), b"")
    return pc.if_else(id_lists.is_valid(), joined, None)


def _lists_to_binary(lists: pa.Array) -> pa.Array:
    buffers = (4 * _list_offsets(lists)).astype(
        np.int32
    ), lists.flatten().to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, *map(pa.py_buffer, buffers)]
    )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
