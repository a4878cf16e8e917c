"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A sketch small enough to broadcast saturates on a large corpus and reports every key as a duplicate.
This one has as many shards as the corpus has blocks, so its error rate is independent of corpus
size and no machine holds the full sketch. Each block sends sparse partial counts to each shard.
The shard aggregates them and reports back which of each block's keys were counted more than once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ringfence.llm.blocks import (
    Blocks,
    get_block_id,
    pack_records,
    build_records,
    unpack_records,
)
from ringfence.llm.words import combine_hashes

# With these settings, about 1 in 150 hashes that occur once is falsely reported as a duplicate.
DEPTH = 4
COUNTERS_PER_KEY = 4
KEY_BITS = 28

_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<u4")])
_MAX_COUNT = np.iinfo(np.uint32).max


def build_sketch(
    blocks: Blocks, hash_texts: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count the hashes of all texts and return packets for a later `estimate_counts` pass."""
    num_shards = blocks.count

    def sketch_block(rows: pa.Table) -> pa.Table:
        hashes = hash_texts(rows["text"].combine_chunks())
        slots, counts = np.unique(
            _hash_to_slots(hashes, num_shards), return_counts=True
        )
        partial_counts = build_records(_COUNT_DTYPE, slots % (1 << KEY_BITS), counts)
        return pack_records(partial_counts, slots >> KEY_BITS, get_block_id(rows))

    return blocks.relay(blocks.scan(sketch_block), _merge_shard_counts)


def estimate_counts(hashes: np.ndarray, inbox: pa.Table, num_shards: int) -> np.ndarray:
    """Estimate corpus-wide counts for a block's hashes. May overcount but never undercounts.

    A hash has the same estimate in every block.
    """
    duplicates, senders = unpack_records(inbox, _COUNT_DTYPE)
    duplicate_slots = senders.astype(np.int64) << KEY_BITS | duplicates["key"]
    indices = pc.index_in(
        pa.array(_hash_to_slots(hashes, num_shards)), pa.array(duplicate_slots)
    )
    return np.append(duplicates["count"], np.uint32(1))[
        indices.fill_null(-1).to_numpy()
    ]


def _hash_to_slots(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map hashes to slots: shard id in the high bits, key within the shard in the low bits."""
    return (hashes % np.uint64(num_shards << KEY_BITS)).astype(np.int64)


def _merge_shard_counts(inbox: pa.Table) -> pa.Table:
    records, senders = unpack_records(inbox, _COUNT_DTYPE)
    keys = records["key"].astype(np.uint64)
    counts = records["count"].astype(np.float64)
    width = np.uint64(COUNTERS_PER_KEY * len(records))
    min_counts = np.full(len(records), float(_MAX_COUNT))
    for row in range(DEPTH):
        buckets = (combine_hashes(keys, np.uint64(row)) % width).astype(np.int64)
        np.minimum(min_counts, np.bincount(buckets, counts)[buckets], out=min_counts)
    records["count"] = min_counts
    return pack_records(
        records[min_counts > 1], senders[min_counts > 1], get_block_id(inbox)
    )
