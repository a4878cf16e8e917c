"""Parquet tables that are appended to or upserted in numbered batches.

Each batch is one directory, committed by a rename, so an interrupted write leaves the previous
state readable. Each batch ID is written only once, so replays are idempotent. Each table supports
a single writer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from ringfence.operators.joins import join_lookup
from ringfence.operators.ranking import first_per_key
from ringfence.sinks.datasets import publish
from ringfence.storage import Folder


def _list_folder_ids(folder: Folder, prefix: str) -> list[int]:
    return sorted(
        int(n.removeprefix(prefix)) for n in folder.names() if n.startswith(prefix)
    )


class AppendOnlyTable:
    """An append-only table stored in batch=<n> partitions that any Parquet reader can read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition_by = partition_by

    def batches(self) -> list[int]:
        return _list_folder_ids(self._folder, "batch=")

    def append(self, df: DataFrame, batch: int) -> None:
        """Write `df` as the given batch, unless that batch already exists."""
        target = self._folder / f"batch={batch}"
        if not target.exists():
            publish(df, target.uri, self._partition_by)

    def adopt(self, staged_dir: Folder, batch: int) -> None:
        """Commit `staged_dir` as the given batch, unless that batch already exists.

        The data must already use this table's layout. A missing directory becomes an empty batch.
        """
        target = self._folder / f"batch={batch}"
        if not target.exists():
            staged_dir.create()
            staged_dir.rename_to(target)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those with a batch ID less than `before`."""
        if not self.batches():
            return self._spark.read.schema(self._schema).parquet()
        df = self._spark.read.schema(f"{self._schema}, batch long").parquet(
            self._folder.uri
        )
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch stores only its changed rows, and reads return the latest version of each key.
    Snapshots let reads skip earlier batches and are written every `snapshot_every` batches. If it
    is None, `compact` must be called explicitly, and applying a batch with an explicit ID never
    reads or lists earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int | None = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, _deleted boolean, _batch long"
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def last_batch(self) -> int | None:
        return max(_list_folder_ids(self._folder, "changes-"), default=None)

    def has_applied(self, batch: int) -> bool:
        return (self._folder / f"changes-{batch}").exists()

    def read(self, up_to: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of batch `up_to` (inclusive)."""
        return self._newest(self._versions(up_to))

    def changes(self, batch: int) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        changes_df = self._open([f"changes-{batch}"])
        return changes_df.filter(~col("_deleted")).drop("_deleted", "_batch")

    def apply(self, changes: DataFrame, batch: int | None = None) -> None:
        """Upsert one row per key, deleting keys whose `change` column is "delete".

        `batch` defaults to the next batch ID. Batches that were already applied are skipped.
        """
        if batch is None:
            batch = (self.last_batch() or 0) + 1
        if self.has_applied(batch):
            return
        is_deleted = (
            col("change") == "delete" if "change" in changes.columns else lit(False)
        )
        self._write(changes.withColumn("_deleted", is_deleted), "changes", batch)
        if self._snapshot_every and len(self._live_folders()) > self._snapshot_every:
            self.compact()

    def compact(self) -> None:
        """Write the full table state as a snapshot. Safe to run concurrently with the writer."""
        batch = self.last_batch()
        if len(self._live_folders(batch)) > 1:
            self._write(
                self.read(batch).withColumn("_deleted", lit(False)), "snapshot", batch
            )

    def merge(
        self, updates: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Combine `updates` with the existing rows for the same keys and upsert the result.

        `combine` must return one row per key. The lookup scans the whole table, so this suits
        occasional bulk updates rather than streaming.
        """
        keys = updates.select(*self._keys).distinct()
        existing_df = self._newest(
            join_lookup(self._versions(), keys, self._keys, "left_semi")
        )
        self.apply(combine(updates.unionByName(existing_df.select(*updates.columns))))

    def _write(self, df: DataFrame, prefix: str, batch: int) -> None:
        versioned_df = df.withColumn("_batch", lit(batch)).to(self._open([]).schema)
        publish(versioned_df, f"{self._folder.uri}/{prefix}-{batch}")

    def _live_folders(self, up_to: int | None = None) -> list[str]:
        """Return the directory names of the latest snapshot and all later change batches."""

        def list_batch_ids(prefix: str) -> list[int]:
            return [
                n
                for n in _list_folder_ids(self._folder, f"{prefix}-")
                if up_to is None or n <= up_to
            ]

        snapshots = list_batch_ids("snapshot")[-1:]
        changes = [
            n for n in list_batch_ids("changes") if not snapshots or n > snapshots[0]
        ]
        return [f"snapshot-{n}" for n in snapshots] + [f"changes-{n}" for n in changes]

    def _open(self, folder_names: Sequence[str]) -> DataFrame:
        paths = (f"{self._folder.uri}/{name}" for name in folder_names)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _versions(self, up_to: int | None = None) -> DataFrame:
        return self._open(self._live_folders(up_to))

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_df = first_per_key(versions, self._keys, [desc("_batch")])
        return latest_df.filter(~col("_deleted")).drop("_deleted", "_batch")
