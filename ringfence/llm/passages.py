"""Deduplicate passages across the corpus, keeping the first occurrence.

1. Estimate the frequency of each word window with a count-min sketch. The sketch never
   underestimates, so a window with a count of one is unique. This filters out most windows.
2. Group the remaining candidates by a 128-bit fingerprint, first within each block and then across
   blocks. Even a passage found in a third of all documents thus contributes only one record per
   block to the global grouping.
3. Route every occurrence except the first in each group back to its block for removal.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from ringfence.llm import count_min
from ringfence.llm.blocks import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    Blocks,
    get_block_id,
    pack_records,
    build_records,
    unpack_records,
)
from ringfence.llm.corpus import join_results, select_keyed_text, struct_array
from ringfence.llm.words import (
    Words,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    window_hashes,
)

_RESULT_SCHEMA = "text string, n_words long, n_removed long"
_PASSTHROUGH_COLUMNS = ("doc_id", "row_key", "others")
_POSITION_FIELDS = ("doc_id", "row_key", "start")
_OCCURRENCE_DTYPE = np.dtype(
    {
        "names": [*_POSITION_FIELDS, "high", "low", "later"],
        "formats": "<i8 <i8 <i4 <u8 <u8 ?".split(),
    }
)
_REPEAT_DTYPE = np.dtype([("start", "<i4"), ("row_key", "<i8")])
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame, width: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated passages from `text`, and add n_words (before removal) and n_removed.

    A word and its trailing whitespace are removed if it falls in a window of `width` words that
    also occurs earlier, either in a document with a smaller id or in the same document. Windows
    are evaluated on the original input, and words are compared without normalization. Texts with
    fewer than `width` words are unchanged, and null or empty texts yield "", 0 and 0. Rows with the
    same id and text count as one document and are not deduplicated against each other. Null ids
    sort last, and different texts with the same id are ordered by hash.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = docs.drop(*result_schema.names)
    rows = select_keyed_text(docs, struct(passthrough["*"]).alias("others"))
    blocks = Blocks(rows, block_bytes)

    estimates = count_min.build_sketch(
        blocks, lambda texts: _hash_windows(Words.split(texts), width)
    )
    candidates = blocks.rescan(
        estimates, partial(_emit_candidates, width, blocks.count), PACKET_SCHEMA
    )
    repeats = blocks.relay(candidates, partial(_emit_repeats, blocks.count))
    schema = StructType([rows.schema[name] for name in _PASSTHROUGH_COLUMNS]).add(
        "result", result_schema
    )
    deduplicated = blocks.rescan(repeats, partial(_remove_block_repeats, width), schema)
    if blocks.collapsed:
        return join_results(docs, deduplicated.select("doc_id", "row_key", "result.*"))
    return deduplicated.select("others.*", "result.*")


def _hash_windows(words: Words, width: int, seed: int = 0) -> np.ndarray:
    return window_hashes(words.hashes(seed), width)[words.window_starts(width)]


def _emit_candidates(
    width: int, shards: int, rows: pa.Table, inbox: pa.Table
) -> pa.Table:
    words = Words.split(rows["text"].combine_chunks())
    hash_high = _hash_windows(words, width)
    hash_low = _hash_windows(words, width, seed=1)
    is_candidate = count_min.estimate_counts(hash_high, inbox, shards) > 1
    starts = words.window_starts(width)[is_candidate]
    row_indices = words.owners[starts]
    occurrences = build_records(
        _OCCURRENCE_DTYPE,
        rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[row_indices],
        rows["row_key"].to_numpy()[row_indices],
        starts - words.offsets[row_indices],
        hash_high[is_candidate],
        hash_low[is_candidate],
        False,
    )
    # Confirmed repeats need no fingerprint and stay keyed by this block's id.
    occurrences["later"] = is_repeat = _has_earlier_duplicate(occurrences)
    targets = np.where(
        is_repeat, get_block_id(rows), (occurrences["low"] % shards).astype(np.int64)
    )
    occurrences["high"][is_repeat] = occurrences["low"][is_repeat] = 0
    return pack_records(occurrences, targets, get_block_id(rows))


def _emit_repeats(blocks: int, inbox: pa.Table) -> pa.Table:
    occurrences, _ = unpack_records(inbox, _OCCURRENCE_DTYPE)
    is_unresolved = ~occurrences["later"]
    occurrences["later"][is_unresolved] = _has_earlier_duplicate(
        occurrences[is_unresolved]
    )
    duplicates = occurrences[occurrences["later"]]
    repeats = build_records(_REPEAT_DTYPE, duplicates["start"], duplicates["row_key"])
    return pack_records(repeats, duplicates["row_key"] % blocks, get_block_id(inbox))


def _has_earlier_duplicate(occurrences: np.ndarray) -> np.ndarray:
    """Return a mask of occurrences whose fingerprint also appears at an earlier position."""
    order = np.lexsort(
        [occurrences[field] for field in reversed(("high", "low", *_POSITION_FIELDS))]
    )
    is_run_start = run_start_mask(occurrences["high"][order], occurrences["low"][order])
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    return np.any(
        [
            occurrences[field] != occurrences[field][first_indices]
            for field in _POSITION_FIELDS
        ],
        axis=0,
    )


def _remove_block_repeats(width: int, rows: pa.Table, inbox: pa.Table) -> pa.Table:
    texts = rows["text"].combine_chunks()
    row_keys = rows["row_key"].to_numpy()
    words = Words.split(texts)
    repeats, _ = unpack_records(inbox, _REPEAT_DTYPE)
    repeats = repeats[np.argsort(repeats["row_key"])]
    starts, ends = (
        np.searchsorted(repeats["row_key"], row_keys, side)
        for side in ("left", "right")
    )
    window_starts = repeats["start"][concat_ranges(starts, ends - starts)]
    remove_mask = words.covered(
        window_starts + np.repeat(words.offsets[:-1], ends - starts), width
    )
    result = struct_array(
        text=_remove_words(texts, words, remove_mask),
        n_words=words.counts,
        n_removed=words.totals(remove_mask),
    )
    return rows.select(_PASSTHROUGH_COLUMNS).append_column("result", result)


def _remove_words(texts: pa.Array, words: Words, remove_mask: np.ndarray) -> pa.Array:
    """Remove the masked words and their trailing whitespace from each text."""
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    can_start_word = np.append(True, is_whitespace)
    can_start_word[offsets] = True
    word_starts = np.flatnonzero(can_start_word[:-1] & ~is_whitespace)
    word_ends = np.minimum(
        np.append(word_starts, len(data))[1:], offsets[words.owners + 1]
    )

    removed_lengths = np.where(remove_mask, word_ends - word_starts, 0)
    new_data = np.delete(
        data, concat_ranges(word_starts[remove_mask], removed_lengths[remove_mask])
    )
    new_offsets = (offsets - sizes_to_offsets(words.totals(removed_lengths))).astype(
        np.int32
    )
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(new_data)
    )
