"""Training utilities: label validation, bounded sampling and full-data threshold calibration."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from ringfence.llm.corpus import sanitize_text
from ringfence.operators.joins import join_lookup
from ringfence.storage import materialize

# Maximum total text size of a sample.
SAMPLE_BYTES = 32 << 20
# Maximum number of label rows (two numeric columns each) to use a broadcast join for.
MAX_BROADCAST_LABELS = 500_000


def held_out(num_folds: int = 5) -> Column:
    """Return whether doc_id hashes to the holdout fold, one of `num_folds` folds."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) row per document labelled 0 or 1, excluding those with both."""
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    return (
        typed_labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def sample_texts(
    df: DataFrame, max_rows: int, max_bytes: int = SAMPLE_BYTES
) -> pa.Table:
    """Collect at most `max_rows` distinct rows, with at most `max_bytes` of `text` in total.

    Rows are selected in hash order, so the sample does not depend on input partitioning. A row
    that exceeds the remaining byte budget is skipped, never truncated.
    """
    hashed = df.withColumn("draw", xxhash64(*df.columns))
    sizes = hashed.groupBy("draw").agg(F.max(octet_length("text")))
    selected_hashes, remaining_bytes = [], max_bytes
    for row_hash, size in sizes.orderBy("draw").limit(max_rows).collect():
        if size <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= size
    sample_keys = df.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = (
        hashed.join(broadcast(sample_keys), "draw", "left_semi").distinct().toArrow()
    )
    return sample.sort_by("draw").drop_columns("draw")


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int,
    max_bytes: int = SAMPLE_BYTES,
) -> tuple[pa.Array, np.ndarray]:
    """Sample up to `rows_per_label` texts and labels per class from `get_valid_labels` output."""
    matched_labels = materialize(
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    order_by = [xxhash64("doc_id"), "doc_id"]
    class_samples = [
        matched_labels.filter(f"label = {n}").orderBy(order_by).limit(rows_per_label)
        for n in (0, 1)
    ]
    sampled_labels = broadcast(reduce(DataFrame.union, class_samples))
    texts = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
    )
    sample = sample_texts(materialize(texts), 2 * rows_per_label, max_bytes)
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def compute_labelled_values(
    docs: DataFrame,
    labels: DataFrame,
    value: Column,
    broadcast_labels: int = MAX_BROADCAST_LABELS,
) -> DataFrame:
    """Return (value, label) for every document with a label from `get_valid_labels`.

    Text is never shuffled: a small label table is broadcast, and a large one is joined after the
    values have been computed.
    """
    if labels.count() <= broadcast_labels:
        joined = docs.select("doc_id", "text").join(broadcast(labels), "doc_id")
        return joined.select(value.alias("value"), "label")
    values = docs.select("doc_id", value.alias("value"))
    return join_lookup(values, labels, ["doc_id"], "inner").drop("doc_id")


def best_threshold_index(thresholds: np.ndarray, errors: np.ndarray) -> int:
    """Return the lowest-error index into ascending `thresholds`; ties go to the most central."""
    best = np.flatnonzero(errors <= errors.min())
    return int(
        best[
            np.argmin(
                np.abs(
                    thresholds[best] - (thresholds[best[0]] + thresholds[best[-1]]) / 2
                )
            )
        ]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, first_moment, second_moment, grad in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
