"""Cluster file system utilities and scratch space in the shared checkpoint directory."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from ringfence.errors import ExportError, MissingInputError

# Scratch data is mostly IDs, for which dictionary encoding only adds overhead. Small row groups let
# the next stage split the data evenly, no matter how few tasks wrote it.
_SCRATCH_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "131072",
}
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which identifies the same directory on every cluster node."""
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Folder":
        return Folder(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        # Serialize the listing in the JVM as {path,path} to avoid one Py4J call per entry.
        apache = self._spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(self._path))
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.uri.rstrip('/')}/")[1:])

    def rename_to(self, target: "Folder") -> None:
        """Move this directory to `target`, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise ExportError(f"could not move {self.uri} to {target.uri}")


class TemporaryFolder(Folder):
    """A directory with a unique random name, making it the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)


def resolve_task_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a `Folder.uri` to a PyArrow file system and path for use on executors."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    root, path = re.fullmatch(r"(\w+:(?://[^/]*)?)(.*)", uri).groups()
    file_system, base_path = arrow_fs.FileSystem.from_uri(
        re.sub(r"^s3a:", "s3:", root) + "/"
    )
    return file_system, base_path.rstrip("/") + path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one.

    It then gets a temporary folder, which lasts as long as the program.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise MissingInputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="ringfence-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created within this context on exit.

    DataFrames built inside the context must not be used afterwards. Scratch data created outside
    such a context remains in the checkpoint directory, like Spark's own checkpoints.
    """
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scratch_folder.set(scratch_dir.uri)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        scratch_dir.discard()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    scratch_dir = _scratch_folder.get()
    if scratch_dir is None:
        scratch_dir = (
            f"{get_checkpoint_dir(spark)}/ringfence-{spark.sparkContext.applicationId}"
        )
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch space and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss. Parquet also gives downstream
    queries column pruning, cheap counts and accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.options(**_SCRATCH_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution cannot choose one.

    Uses the larger of the shuffle partition count and the core count. If shuffle partitions are not
    configured, only local mode relies on cores alone, since a cluster may still be scaling up.
    """
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is None and spark.sparkContext.master.startswith(
        "local"
    ):
        return cores
    return max(cores, int(spark.conf.get(conf_key)))


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` across the cluster, for work that is expensive relative to input size.

    Adaptive query execution sizes partitions by bytes alone and would create too few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), key)
