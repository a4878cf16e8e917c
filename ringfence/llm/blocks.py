"""Partition a corpus into evenly sized blocks and pack the records shuffled between them.

Word n-gram operations produce one record per word in the corpus. With one Spark row per record,
the shuffles would be several times larger than the text. Instead, all records for a given source
and target block are packed into a single row, called a packet.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from ringfence.llm.words import sizes_to_offsets, concat_ranges, run_start_mask
from ringfence.operators.ranking import first_per_key
from ringfence.storage import get_parallelism

BLOCK_BYTES = 8 << 20
PACKET_SCHEMA = "block int, sender int, records binary"

# Per-row overhead in the size estimate, so large numbers of empty texts are also partitioned.
_ROW_BYTES = 64
# Each task processes multiple blocks sequentially, avoiding millions of tasks on a large corpus.
_BLOCKS_PER_TASK = 32


class Blocks:
    """Rows of `corpus.select_keyed_text`, partitioned by key into blocks of about `block_bytes`.

    The key hash includes the document id, so duplicate texts and large sources are distributed
    evenly. Spark shuffles the text once, regardless of how many passes a plan makes over the
    blocks. Only duplicates with the same id and text cannot be distributed. If they would exceed
    the block size, the input is deduplicated first and `collapsed` is set to True.
    """

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        row_bytes = octet_length("text") + _ROW_BYTES
        key_sizes_df = rows.groupBy("row_key").agg(
            F.max(row_bytes).alias("one"), F.sum(row_bytes).alias("all")
        )
        totals_df = key_sizes_df.agg(
            F.sum("one"), F.sum("all"), F.max(col("all") - col("one"))
        )
        distinct_bytes, total_bytes, max_duplicate_bytes = (
            total or 0 for total in totals_df.first()
        )
        self.collapsed = max_duplicate_bytes > block_bytes
        if self.collapsed:
            rows = first_per_key(rows, ["doc_id", "row_key"], ["row_key"])
            total_bytes = distinct_bytes
        spark = rows.sparkSession
        self.count = max(
            math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
        )
        self._tasks = min(
            self.count, max(get_parallelism(spark), self.count // _BLOCKS_PER_TASK)
        )
        assigned_df = rows.withColumn(
            "block", pmod("row_key", lit(self.count)).cast("int")
        )
        self._rows = self._by_block(assigned_df)

    def _by_block(self, df: DataFrame):
        return df.repartitionById(self._tasks, "block").groupBy("block")

    def scan(self, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply `func` to each block's rows and return the resulting packets."""
        return self._rows.applyInArrow(lambda rows: func(rows), PACKET_SCHEMA)

    def relay(
        self, packets_df: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Group packets by target block, apply `func` to each group and return the new packets."""
        return self._by_block(packets_df).applyInArrow(
            lambda packets: func(packets), PACKET_SCHEMA
        )

    def rescan(
        self,
        packets_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup each block's rows with its incoming packets and apply `func`."""
        cogrouped = self._rows.cogroup(self._by_block(packets_df))
        return cogrouped.applyInArrow(lambda rows, packets: func(rows, packets), schema)


def get_block_id(block: pa.Table) -> int:
    return block["block"][0].as_py()


def pack_records(records: np.ndarray, targets: np.ndarray, sender: int) -> pa.Table:
    """Serialize records into one packet per target block, preserving order within each packet.

    The first field is delta-encoded, and bytes are grouped into planes by their offset in the
    record. This produces long runs of identical bytes, which compress well during the shuffle.
    """
    sort_indices = np.argsort(targets, kind="stable")
    records, targets = records[sort_indices], targets[sort_indices]
    is_packet_start = run_start_mask(targets)
    first_field = records[records.dtype.names[0]]
    first_field[1:] -= np.where(is_packet_start[1:], 0, first_field[:-1])

    bounds = np.append(np.flatnonzero(is_packet_start), len(records)).astype(np.int32)
    num_packets = len(bounds) - 1
    offsets = pa.py_buffer(bounds)
    byte_planes = [
        pa.Array.from_buffers(
            pa.binary(), num_packets, [None, offsets, pa.py_buffer(plane.copy())]
        )
        for plane in records.view(np.uint8).reshape(-1, records.itemsize).T
    ]
    return pa.table(
        {
            "block": targets[is_packet_start].astype(np.int32),
            "sender": np.full(num_packets, sender, np.int32),
            "records": pc.binary_join_element_wise(*byte_planes, b""),
        }
    )


def unpack_records(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packets and return the records along with each record's source block id."""
    payloads = packets["records"].to_numpy()
    data = np.frombuffer(b"".join(payloads), np.uint8)
    counts = np.fromiter(map(len, payloads), np.int64) // dtype.itemsize
    packet_starts = sizes_to_offsets(counts)[:-1]
    byte_offsets = concat_ranges(packet_starts * dtype.itemsize, counts)
    strides = np.repeat(counts, counts)
    byte_planes = [
        data[byte_offsets + plane * strides] for plane in range(dtype.itemsize)
    ]
    records = np.stack(byte_planes, axis=1).view(dtype).ravel()

    first_field = records[dtype.names[0]]
    prefix_sums = np.cumsum(first_field, dtype=first_field.dtype)
    first_field[:] = prefix_sums - np.repeat(
        (prefix_sums - first_field)[packet_starts], counts
    )
    return records, np.repeat(packets["sender"].to_numpy(), counts)


def build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records
