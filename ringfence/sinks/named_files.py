"""Write CSV files with the exact file names the dialer imports.

Spark's writer generates its own file names, and renaming its output afterwards requires a serial
loop over every file. This module does all the work on the executors instead, in two steps:

1. Rows are formatted and sorted across the cluster, regardless of individual file size. Each task
   writes its lines to a hidden staging file and records each output file's byte range (segment).
2. Each file's segments are concatenated after a header, and the result is renamed into place.

Both steps are idempotent, so retrying after executor loss or an interrupted run is safe.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_list, count, sort_array, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from ringfence.errors import ExportError
from ringfence.sinks.csv_files import Dialect
from ringfence.sinks.datasets import SUPERSEDED_DIR, staging
from ringfence.storage import Folder, repartition_by_key, resolve_task_file_system

EXPORT_MANIFESTS_DIR = ".exports"

_COPY_BUFFER_BYTES = 8 << 20
_MAX_REPORTED_FAILURES = 20
_SEGMENT_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("run", pa.string()),
        ("task", pa.int32()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("work_file", pa.string()),
        ("row_count", pa.int64()),
    ]
)
_MANIFEST_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("row_count", pa.int64()), ("error", pa.string())]
)


def write_named_files(
    df: DataFrame,
    output_dir: str,
    *,
    columns: Sequence[str],
    order: str,
    dialect: Dialect,
    export: str,
    name: str = "file_name",
) -> DataFrame:
    """Write one file per value of the column `name`, and return each `file_name` and `row_count`.

    `order` must be unique within a file. `export` identifies the set of files across runs: this
    run replaces all of that export's files in `output_dir` and leaves other exports untouched.
    If some files fail, the rest are still written and an ExportError reports the failures.
    """
    spark = df.sparkSession
    output = Folder(spark, output_dir)
    runs = output / EXPORT_MANIFESTS_DIR / re.sub(r"\W+", "-", export)
    lines = (
        df.select(
            col(name).alias("file_name"), order, dialect.line(columns).alias("line")
        )
        .repartitionByRange("file_name", order)
        .sortWithinPartitions("file_name", order)
        .drop(order)
    )
    observation = Observation()
    with staging(spark, output.uri) as staging_folder:
        staging_folder.create()
        run = runs / staging_folder.name
        write = partial(
            _write_segments, work_dir=staging_folder.uri, run=run.name, dialect=dialect
        )
        lines.mapInArrow(write, from_arrow_schema(_SEGMENT_SCHEMA)).write.parquet(
            f"{run.uri}/pieces"
        )

        # File names found only in previous runs get no segments, which marks those files as stale.
        segment = struct("task", "work_file", "offset", "length", "row_count")
        current_run_segment = when(col("run") == run.name, segment)
        all_segments = spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
            f"{runs.uri}/*/pieces"
        )
        publish = partial(
            _publish_files,
            work_dir=staging_folder.uri,
            output_dir=output.uri,
            header=dialect.header(columns),
        )
        (
            repartition_by_key(all_segments, "file_name")
            .groupBy("file_name")
            .agg(sort_array(collect_list(current_run_segment)).alias("pieces"))
            .mapInArrow(publish, from_arrow_schema(_MANIFEST_SCHEMA))
            .observe(observation, count("error").alias("failures"))
            .write.parquet(f"{run.uri}/manifest")
        )

    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{run.uri}/manifest"
    )
    if observation.get["failures"]:
        failures = (
            manifest.dropna(subset="error")
            .orderBy("file_name")
            .take(_MAX_REPORTED_FAILURES)
        )
        raise ExportError(
            f"{observation.get['failures']} files could not be written, all listed in "
            f"{run.uri}/manifest: "
            + "; ".join(f"{row.file_name} ({row.error})" for row in failures)
        )
    return manifest.drop("error")


def _write_segments(
    batches: Iterable[pa.RecordBatch], work_dir: str, run: str, dialect: Dialect
) -> Iterator[pa.RecordBatch]:
    file_system, work_path = resolve_task_file_system(work_dir)
    task_info = {
        "run": run,
        "task": TaskContext.get().partitionId(),
        "work_file": uuid.uuid4().hex,
    }
    segments = {}
    with file_system.open_output_stream(
        f"{work_path}/{task_info['work_file']}"
    ) as stream:
        for batch in batches:
            rows = zip(batch["file_name"].to_pylist(), batch["line"].to_pylist())
            for name, group in groupby(rows, key=itemgetter(0)):
                lines = [line for _, line in group]
                empty_segment = {
                    "file_name": name,
                    "offset": stream.tell(),
                    "length": 0,
                    "row_count": 0,
                }
                segment = segments.setdefault(name, {**task_info, **empty_segment})
                segment["length"] += stream.write(dialect.encode("".join(lines)))
                segment["row_count"] += len(lines)
    yield pa.RecordBatch.from_pylist(list(segments.values()), _SEGMENT_SCHEMA)


def _publish_files(
    batches: Iterable[pa.RecordBatch], work_dir: str, output_dir: str, header: bytes
) -> Iterator[pa.RecordBatch]:
    file_system, work_path = resolve_task_file_system(work_dir)
    _, output_path = resolve_task_file_system(output_dir)
    for batch in batches:
        manifest_rows = []
        for name, segments in zip(
            batch["file_name"].to_pylist(), batch["pieces"].to_pylist()
        ):
            error = None
            try:
                if segments:
                    staged_path = _concatenate_segments(
                        file_system, work_path, header, segments
                    )
                    _replace_if_changed(file_system, staged_path, output_path, name)
                elif _is_valid_file_name(name):
                    _archive_file(file_system, output_path, name)
            except OSError as exc:
                error = str(exc)
            if segments or error:
                row_count = sum(segment["row_count"] for segment in segments)
                manifest_rows.append(
                    {"file_name": name, "row_count": row_count, "error": error}
                )
        yield pa.RecordBatch.from_pylist(manifest_rows, _MANIFEST_SCHEMA)


def _is_valid_file_name(name: str | None) -> bool:
    return bool(name) and not name.startswith(".") and "/" not in name


def _concatenate_segments(
    file_system: FileSystem, work_path: str, header: bytes, segments: list[dict]
) -> str:
    path = f"{work_path}/{uuid.uuid4().hex}"
    with file_system.open_output_stream(path) as stream:
        stream.write(header)
        for segment in segments:
            end = segment["offset"] + segment["length"]
            with file_system.open_input_file(
                f"{work_path}/{segment['work_file']}"
            ) as source:
                for offset in range(segment["offset"], end, _COPY_BUFFER_BYTES):
                    stream.write(
                        source.read_at(min(_COPY_BUFFER_BYTES, end - offset), offset)
                    )
    return path


def _replace_if_changed(
    file_system: FileSystem, staged_path: str, output_path: str, name: str
) -> None:
    """Rename a staged file into place, unless the target already has identical content."""
    if not _is_valid_file_name(name):
        raise OSError(f"{name!r} is not a plain file name")
    target = f"{output_path}/{name}"
    if file_system.get_file_info(target).is_file:
        if _hash_file(file_system, target) == _hash_file(file_system, staged_path):
            return
        _archive_file(file_system, output_path, name)
    file_system.move(staged_path, target)


def _archive_file(file_system: FileSystem, output_path: str, name: str) -> None:
    if file_system.get_file_info(f"{output_path}/{name}").is_file:
        file_system.create_dir(f"{output_path}/{SUPERSEDED_DIR}")
        file_system.move(
            f"{output_path}/{name}",
            f"{output_path}/{SUPERSEDED_DIR}/{name}-{uuid.uuid4().hex}",
        )


def _hash_file(file_system: FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as file:
        return hashlib.file_digest(file, "sha256").digest()
