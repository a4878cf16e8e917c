"""Streaming job history, partitioned by day so that a micro-batch reads only the days it needs."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit

from ringfence.session import default_settings
from ringfence.sinks.datasets import staging
from ringfence.storage import Folder, materialize

Days = set[date | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each day needs its own file, so writing many days benefits from parallelism even with little data.
_PARALLELISM_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


def list_day_partitions(folder: Folder) -> Days:
    """Return a folder's `day` partition values. There is one per date, so the set stays small."""
    return {
        _parse_day(name.removeprefix("day="))
        for name in folder.names()
        if name.startswith("day=")
    }


def _parse_day(text: str) -> date | None:
    return None if text == _NULL_PARTITION else date.fromisoformat(text)


def _partition_name(day: date | None) -> str:
    return f"day={day or _NULL_PARTITION}"


class Ledger:
    """An append-only store of rows with a `day`, in write-once day=<date>/batch=<n> partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, batch long"

    def days(self) -> Days:
        return list_day_partitions(self._folder)

    def read(self, days: Iterable[date | None], before: int) -> DataFrame:
        """Read the rows for `days` with a batch ID below `before`, including the `batch` column."""
        stored_days = self.days().intersection(days) if before else ()
        paths = [f"{self._folder.uri}/{_partition_name(day)}" for day in stored_days]
        reader = self._spark.read.schema(self._schema)
        if not paths:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins to it.
            return reader.parquet().limit(0)
        df = reader.option("basePath", self._folder.uri).parquet(*paths)
        return df.filter(col("batch") < before)

    def append(self, df: DataFrame, batch_id: int) -> Days:
        """Write a batch and return its days. A replay adds only the missing partitions."""
        with staging(self._spark, self._folder.uri) as staging_dir:
            # Rebalancing writes one file for a small partition and still splits a large one.
            with default_settings(df.sparkSession, _PARALLELISM_SETTINGS):
                df.hint("rebalance", "day").write.parquet(
                    staging_dir.uri, partitionBy="day"
                )
            days = list_day_partitions(staging_dir)
            for partition in map(_partition_name, days):
                target = self._folder / f"{partition}/batch={batch_id}"
                if not target.exists():
                    (staging_dir / partition).rename_to(target)
        return days

    def admit(
        self,
        batch_df: DataFrame,
        key_cols: Sequence[str],
        batch_id: int,
        write: Callable[[DataFrame], DataFrame] | None = None,
    ) -> tuple[DataFrame, Days]:
        """Deduplicate within and across batches, record the new rows, and return them and their days.

        Duplicates within the batch are combined before the shuffle. A duplicate has the same `day`
        as its original, however late it arrives, so only the batch's own days are scanned. The
        ledger stores only the columns in its schema. New rows are materialized in scratch space,
        unless a `write` callback is given to persist them and return the persisted DataFrame.
        """
        # Collect the days during the write, as strings: observed dates before 1583 get shifted.
        observation = Observation()
        day = coalesce(col("day").cast("string"), lit(_NULL_PARTITION))
        distinct_df = materialize(
            batch_df.distinct().observe(observation, collect_set(day).alias("days"))
        )
        seen_df = self.read(map(_parse_day, observation.get["days"]), before=batch_id)
        unseen_df = distinct_df.join(seen_df, list(key_cols), "left_anti")
        if write:
            new_df = write(unseen_df)
        else:
            new_df = materialize(unseen_df) if batch_id else distinct_df
        return new_df, self.append(
            new_df.select(*seen_df.drop("batch").columns), batch_id
        )
