"""All-or-nothing writes of Parquet datasets."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringfence.concurrency import run_concurrently
from ringfence.storage import TemporaryFolder, Folder

STAGING_DIR = ".staging"
SUPERSEDED_DIR = ".superseded"


@contextmanager
def staging(spark: SparkSession, output_dir: str) -> Iterator[TemporaryFolder]:
    """Yield a hidden staging folder on the output file system and clean it up on exit."""
    staging_folder = TemporaryFolder(spark, f"{output_dir}/{STAGING_DIR}")
    try:
        yield staging_folder
    finally:
        staging_folder.discard()


def replace_dataset(staged: Folder, target: Folder) -> None:
    """Rename `staged` to `target`, backing up any existing version first.

    Two folders cannot be swapped atomically. If the second rename fails, the first is rolled back.
    If the process crashes between them, `resolve_current_version` still finds the previous data.
    """
    backup = _backup_folder(target)
    _archive_or_restore(backup, target)
    if target.exists():
        target.rename_to(backup)
    try:
        staged.rename_to(target)
    finally:
        _archive_or_restore(backup, target)


def resolve_current_version(target: Folder) -> Folder:
    """Return `target`, or its backup if an interrupted replacement left it missing."""
    if not target.exists() and (backup := _backup_folder(target)).exists():
        return backup
    return target


def _backup_folder(target: Folder) -> Folder:
    return target.parent / f"{SUPERSEDED_DIR}/{target.name}"


def _archive_or_restore(backup: Folder, target: Folder) -> None:
    """Archive any existing backup, or restore it if `target` is missing."""
    if backup.exists():
        archive = backup.parent / f"{backup.name}-{uuid.uuid4().hex}"
        backup.rename_to(archive if target.exists() else target)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to `path`, replacing any existing dataset, and return the stored copy."""
    spark = df.sparkSession
    target = Folder(spark, path)
    with staging(spark, target.parent.uri) as staging_folder:
        df.write.parquet(staging_folder.uri, partitionBy=list(partition_by))
        replace_dataset(staging_folder, target)
    return spark.read.schema(df.schema).parquet(target.uri)


def publish_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each dataset under its name in `output_dir`, and return the stored copies."""
    writes = (
        partial(publish, df, f"{output_dir}/{name}") for name, df in datasets.items()
    )
    return dict(zip(datasets, run_concurrently(spark, writes)))


def publish_partitions(
    df: DataFrame,
    table_dir: str,
    partition_column: str,
    partition_values: Sequence[object],
) -> None:
    """Overwrite only the table partitions listed in `partition_values`.

    All partitions are written in a single job. A value with no rows gets an empty folder, which
    replaces its previous rows and marks the partition as processed.
    """
    table = Folder(df.sparkSession, table_dir)
    with staging(df.sparkSession, table.uri) as staging_folder:
        df.write.parquet(staging_folder.uri, partitionBy=partition_column)
        for value in partition_values:
            partition = staging_folder / f"{partition_column}={value}"
            partition.create()
            replace_dataset(partition, table / partition.name)
