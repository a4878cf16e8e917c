"""Running bottom-N rows per key over a stream, backed by Spark's state store."""

import struct
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

NUM_SHARDS = 32_768


def running_bottom_n(
    stream: DataFrame,
    key: str,
    sort_cols: Sequence[Column],
    n: int,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Track the `n` smallest distinct rows per string `key`. A row is a list of non-null integers.

    For each key in a micro-batch, return those rows `before` and `after` the batch, in ascending
    order, and the key's running row count as `total`. Each task pre-aggregates its input to `n`
    rows per key, so a hot key shuffles little data and its state stays bounded.

    Transferring a state object to Python costs far more than updating a key, so keys are hashed
    into `shards` state groups and a batch loads only the groups for its keys. Allow roughly one
    shard per thousand keys. The shard count must not change for the lifetime of a checkpoint.
    """
    col_names = [f"number_{i}" for i in range(len(sort_cols))]
    row_format = f"<{len(col_names)}q"
    output_cols = pd.Index([key, "total", "before", "after"])

    def pack_rows(table: pa.Table) -> pa.Array:
        values = np.column_stack([table[name].to_numpy() for name in col_names]).astype(
            "<i8"
        )
        row_type = pa.binary(struct.calcsize(row_format))
        buffer = pa.py_buffer(values.tobytes())
        return pa.Array.from_buffers(row_type, len(table), [None, buffer]).cast(
            pa.binary()
        )

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by([key, *col_names])
                .aggregate([([], "count_all")])
            )
            sorted_rows = distinct_rows.sort_by(
                [(name, "ascending") for name in col_names]
            )
            grouped = (
                sorted_rows.append_column("packed", pack_rows(sorted_rows))
                .group_by(key, use_threads=False)
                .aggregate([("count_all", "sum"), ("packed", "list")])
            )
            bottom_n = pc.binary_join(pc.list_slice(grouped["packed_list"], 0, n), b"")
            summary = {
                key: grouped[key],
                "rows": grouped["count_all_sum"],
                "lowest": bottom_n,
            }
            yield from pa.table(summary).to_batches()

    def update_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        keys, counts, packed_rows = state.getOption or ([], [], [])
        totals = Counter(dict(zip(keys, counts)))
        bottom_n = dict(zip(keys, packed_rows))
        before, after = {}, {}
        for pdf in pdfs:
            for row_key, row_count, packed, _ in pdf.to_numpy().tolist():
                if row_key not in before:
                    stored = bottom_n.get(row_key, b"")
                    before[row_key] = after[row_key] = [
                        *struct.iter_unpack(row_format, stored)
                    ]
                totals[row_key] += row_count
                after[row_key] = sorted(
                    {*after[row_key], *struct.iter_unpack(row_format, packed)}
                )[:n]
        for row_key, rows in after.items():
            bottom_n[row_key] = b"".join(
                [struct.pack(row_format, *row) for row in rows]
            )
        state.update(
            (
                [*bottom_n],
                [totals[row_key] for row_key in bottom_n],
                [*bottom_n.values()],
            )
        )
        updates = [
            (row_key, totals[row_key], before[row_key], after[row_key])
            for row_key in after
        ]
        yield pd.DataFrame(updates, columns=output_cols, dtype=object)

    long_cols = [
        col.cast("long").alias(name) for col, name in zip(sort_cols, col_names)
    ]
    rows_type = "array<array<long>>"
    return (
        stream.select(key, *long_cols)
        .mapInArrow(pre_aggregate, f"{key} string, rows long, lowest binary")
        .withColumn("shard", pmod(xxhash64(key), lit(shards)))
        .groupBy("shard")
        .applyInPandasWithState(
            update_state,
            f"{key} string, total long, before {rows_type}, after {rows_type}",
            "keys array<string>, totals array<long>, lowest array<binary>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
