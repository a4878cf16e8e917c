"""Helpers for preparing corpus columns and joining results back to documents."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from ringfence.llm.words import sizes_to_offsets, run_start_mask
from ringfence.storage import materialize

# Vectorized code uses tens of bytes of memory per byte of text, so input is chunked to this size.
CHUNK_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_identifier() -> Column:
    """Build a (doc_id, row_key) struct. row_key distinguishes texts with duplicate or null ids."""
    doc_id = col("doc_id").cast("long")
    # Match the nullability of stored keys so that joins need no cast or extra shuffle.
    return F.struct(doc_id, xxhash64(doc_id, sanitize_text())).cast(
        "struct<doc_id:long,row_key:long>"
    )


def select_keyed_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select doc_id, row_key, the sanitized text and `extra_cols`."""
    keys = [row_identifier()[name].alias(name) for name in ("doc_id", "row_key")]
    return docs.select(*keys, sanitize_text().alias("text"), *extra_cols)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results` to `docs` on (doc_id, row_key), which must be unique in `results`."""
    key_col = unique_temp_name()
    result_col = unique_temp_name()
    values = F.struct(*results.drop("doc_id", "row_key").columns)
    lookup = results.select(
        F.struct("doc_id", "row_key").alias(key_col), values.alias(result_col)
    )
    joined = docs.withColumn(key_col, row_identifier()).join(lookup, key_col, "left")
    return expand_struct(joined, col(result_col)).drop(key_col, result_col)


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on (doc_id, row_key)."""
    key_col = unique_temp_name()
    excluded_keys = excluded.select(F.struct("doc_id", "row_key").alias(key_col))
    return docs.join(excluded_keys, row_identifier() == col(key_col), "left_anti")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing any with the same name."""
    temp_col = unique_temp_name()
    df = df.withColumn(temp_col, struct)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def unique_temp_name() -> str:
    return f"_{uuid.uuid4().hex}"


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes` each, without splitting any text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [*np.flatnonzero(run_start_mask(offsets // chunk_bytes)), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `func` as an Arrow UDF returning one value per text. Only `text` leaves the JVM."""

    @arrow_udf(result_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([func(chunk) for chunk in chunks(texts)])

    return apply_in_chunks(text)


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and delete its shuffle files immediately.

    Spark would otherwise keep these corpus-sized files until its next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
