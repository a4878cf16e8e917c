"""Read the shared drive's many small, inconsistently formatted files as a single table.

Text files and workbooks are loaded as rows of (path, modified_at, content). Executors parse each
file into records, and all later steps are standard DataFrame transformations. An unreadable file
never fails the job; it is reported as a row in `ParsedFiles.problems`.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    inline,
    inline_outer,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ringfence.errors import MissingInputError
from ringfence.functions.dates import LOCAL_ZONE
from ringfence.sinks.datasets import publish
from ringfence.sources.delimited import split_records
from ringfence.sources.schemas import SCHEMAS
from ringfence.sources.workbooks import read_sheets
from ringfence.storage import (
    Folder,
    materialize,
    repartition_by_key,
    resolve_task_file_system,
)

log = logging.getLogger(__name__)

TEXT_EXTENSIONS = (".csv", ".txt")
WORKBOOK_EXTENSIONS = (".xlsx", ".xlsm")

_RECORDS_PER_CHUNK = 1_000
_RECORDS_PER_BATCH = 20_000
_STRING_LIST_TYPE = pa.list_(pa.string())
_RECORD_TYPE = pa.struct(
    [("row_no", pa.int64()), ("cells", _STRING_LIST_TYPE), ("rejected", pa.bool_())]
)
_LISTING_SCHEMA = pa.schema(
    [("path", pa.string()), ("modified_at", pa.timestamp("us"))]
)
_CHUNK_SCHEMA = pa.schema(
    [
        *_LISTING_SCHEMA,
        ("sheet", pa.string()),
        ("header", _STRING_LIST_TYPE),
        ("records", pa.list_(_RECORD_TYPE)),
        ("problem", pa.string()),
    ]
)


def _to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


def file_name(path: Column | str = "path") -> Column:
    return substring_index(path, "/", -1)


def is_directly_in(folder: str) -> Column:
    path = col("path")
    return path.startswith(f"{folder}/") & (
        path == concat(lit(f"{folder}/"), file_name())
    )


def is_hidden() -> Column:
    """Match dotfiles and the lock files created by office applications."""
    return file_name().rlike("^[.~]")


def has_extension(extensions: Sequence[str]) -> Column:
    return lower(regexp_extract("path", r"\.[^./]*\z", 0)).isin(*extensions)


def select_files(files: DataFrame, folder: str, extensions: Sequence[str]) -> DataFrame:
    """Return the non-hidden files directly in `folder` that have one of the given extensions."""
    return files.where(
        is_directly_in(folder) & ~is_hidden() & has_extension(extensions)
    )


def cell(name: str, cells: Column | str = "cells") -> Column:
    """Return a record's value in the first column called `name`, or null if empty or missing."""
    return get(cells, (array_position("header", name) - 1).cast("int"))


@dataclass(frozen=True)
class ParsedFiles:
    """Records and parse errors from a set of files.

    `chunks` has at least one row per file or sheet: path, modified_at, sheet (null for text files),
    the trimmed, lowercased header, a bounded array of records, any read error (`problem`), and any
    missing required columns (`lacks`).
    """

    chunks: DataFrame

    def _all_records(self) -> DataFrame:
        return self.chunks.select(
            "path", "modified_at", "sheet", "header", inline("records")
        )

    def records(self) -> DataFrame:
        """Return one row per accepted, non-empty record, with `row_no`, `header` and `cells`."""
        return self._all_records().where(~col("rejected")).drop("rejected")

    def columns(self, names: Sequence[str]) -> DataFrame:
        """Select columns by header name across all files, filling missing columns with null."""
        columns = (cell(name).alias(name) for name in names)
        return self.records().select("path", "modified_at", "sheet", "row_no", *columns)

    def cells(self) -> DataFrame:
        """Explode records into one row per non-empty cell."""
        return (
            self.records()
            .select("*", posexplode("cells").alias("index", "value"))
            .where(col("value").isNotNull())
            .select(
                "path",
                "sheet",
                "row_no",
                (col("index") + 1).alias("col_no"),
                get("header", col("index")).alias("header"),
                "value",
            )
        )

    def requiring(self, names: Column) -> "ParsedFiles":
        """Flag files or sheets missing any column in the `names` array, but keep their records."""
        return ParsedFiles(
            self.chunks.withColumn("lacks", array_except(names, "header"))
        )

    def with_problems(self) -> DataFrame:
        """Return one row per record, with a nullable `problem` struct describing any error.

        A file or sheet without records still produces one row.
        """
        rejected = col("rejected")
        missing_msg = concat(
            lit("no column "), nullif(array_join("lacks", ", "), lit(""))
        )
        reason = coalesce(
            when(rejected, "more fields than the header"), "problem", missing_msg
        )
        record_cols = (
            when(rejected, col(name)).alias(name) for name in ("row_no", "cells")
        )
        problem = struct("path", "sheet", reason.alias("problem"), *record_cols)
        records_df = self.chunks.select("*", inline_outer("records")).drop("records")
        return records_df.withColumn("problem", when(reason.isNotNull(), problem))

    def problems(self) -> DataFrame:
        """Return one row per unreadable or incomplete file or sheet, and per rejected record."""
        return (
            self.with_problems().dropna(subset="problem").select("problem.*").distinct()
        )

    def reported(self, report_path: str) -> "ParsedFiles":
        """Materialize and return the parsed files, writing an error report to `report_path`."""
        parsed = ParsedFiles(materialize(self.chunks))
        observation = Observation()
        first_error = F.min(concat_ws(": ", "path", "sheet", "problem"))
        metrics = [count("*").alias("count"), first_error.alias("first")]
        publish(parsed.problems().observe(observation, *metrics), report_path)
        if observation.get["count"]:
            log.warning(
                "%(count)d files or records were not read in full (%(first)s): see %(report)s",
                {**observation.get, "report": report_path},
            )
        return parsed


def parse_files(
    files: DataFrame,
    sheets: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> ParsedFiles:
    """Parse files into records, treating anything other than a workbook as delimited Latin-1 text.

    Reads the given `sheets` of each workbook, or the first sheet by default. `columns` prunes
    columns inside the task, because Spark cannot push the projection down itself. No types are
    inferred, so phone numbers keep their original text.
    """
    files_df = repartition_by_key(
        files.select("path", "modified_at", "content"), "path"
    )
    parse = partial(
        _parse_batches, split=partial(_iter_file_chunks, sheets=sheets, columns=columns)
    )
    return ParsedFiles(
        files_df.mapInArrow(parse, _to_spark_schema(_CHUNK_SCHEMA))
    ).requiring(array())


def _parse_batches(
    batches: Iterable[pa.RecordBatch],
    split: Callable[[str, bytes | None], Iterator[dict]],
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for batch in batches:
        for path, modified_at, content in zip(*batch.columns):
            for chunk in split(path.as_py(), content.as_py()):
                buffer.append(
                    {"path": path.as_py(), "modified_at": modified_at.as_py(), **chunk}
                )
                buffer_size += len(chunk["records"]) + 1
                if buffer_size >= _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                    buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)


def _iter_file_chunks(
    path: str,
    content: bytes | None,
    sheets: Sequence[str] | None,
    columns: Sequence[str] | None,
) -> Iterator[dict]:
    for table in _parse_tables(path, content, sheets):
        if columns is not None and "header" in table:
            table = _select_columns(table, columns)
        records = iter(table.get("records", ()))
        yield {**table, "records": list(islice(records, _RECORDS_PER_CHUNK))}
        while chunk := list(islice(records, _RECORDS_PER_CHUNK)):
            yield {**table, "records": chunk}


def _select_columns(table: dict, columns: Sequence[str]) -> dict:
    """Select the first column matching each name. Rejected records keep all their fields."""
    header = [name for name in columns if name in table["header"]]
    indices = [table["header"].index(name) for name in header]

    def select_cells(cells: list[str | None]) -> list[str | None]:
        return [cells[index] if index < len(cells) else None for index in indices]

    records = (
        (row_no, cells if rejected else select_cells(cells), rejected)
        for row_no, cells, rejected in table["records"]
    )
    return {**table, "header": header, "records": records}


def _parse_tables(
    path: str, content: bytes | None, sheets: Sequence[str] | None
) -> list[dict]:
    if content is None:
        return [{"problem": "unreadable: it could not be opened"}]
    try:
        if path.lower().endswith(WORKBOOK_EXTENSIONS):
            return _parse_workbook_tables(content, sheets)
        return [_parse_text_table(content)]
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt archive can raise many exception types, all of which affect only this file.
        return [{"problem": f"unreadable: {error}"}]


def _parse_text_table(content: bytes) -> dict:
    raw_records = split_records(content.decode("latin-1"))
    header = next(raw_records, None)
    if header is None:
        return {"problem": "no header"}
    records = (
        (row_no, [field or None for field in fields], len(fields) > len(header))
        for row_no, fields in enumerate(raw_records, start=1)
        if any(fields) or len(fields) > len(header)
    )
    return {"header": _normalize_header(header), "records": records}


def _parse_workbook_tables(content: bytes, names: Sequence[str] | None) -> list[dict]:
    sheets = read_sheets(content, names)
    tables = [
        {"sheet": n, "problem": "missing sheet"} for n in names or () if n not in sheets
    ]
    for name, rows in sheets.items():
        header = next((cells for row_no, cells in rows if row_no == 1), [])
        tables.append(
            {
                "sheet": name,
                "header": _normalize_header(header),
                "records": [
                    (n - 1, cells, False) for n, cells in rows if n > 1 and any(cells)
                ],
                "problem": None if any(header) else "no header",
            }
        )
    return tables


def _normalize_header(header: list[str | None]) -> list[str | None]:
    return [name and name.strip().lower() for name in header]


def scan_drive(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Recursively read the files under `folder` as rows of (path, modified_at, content).

    Paths are relative to `root`. Executors open the files directly, because Spark's built-in file
    sources skip names that start with an underscore, which would exclude most dialer files.
    """
    drive = Folder(spark, root)
    if not (drive / folder).exists():
        raise MissingInputError(f"folder {drive.uri}/{folder} does not exist")
    listing_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_files, root=drive.uri, folder=folder),
        _to_spark_schema(_LISTING_SCHEMA),
    )
    return repartition_by_key(materialize(listing_df), "path").mapInArrow(
        partial(_read_files, root=drive.uri), SCHEMAS["mailing_files"]
    )


def _list_files(
    _: Iterable[pa.RecordBatch], root: str, folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_task_file_system(root)
    entries = (
        {
            "path": entry.path.removeprefix(base_path).lstrip("/"),
            "modified_at": entry.mtime.astimezone(ZoneInfo(LOCAL_ZONE)).replace(
                tzinfo=None
            ),
        }
        for entry in _walk_files(file_system, f"{base_path}/{folder}")
    )
    while batch := list(islice(entries, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _LISTING_SCHEMA)


def _walk_files(file_system: FileSystem, root: str) -> Iterator[FileInfo]:
    """Yield files recursively, listing one directory at a time to limit memory use."""
    pending_dirs = [root]
    while pending_dirs:
        for entry in file_system.get_file_info(FileSelector(pending_dirs.pop())):
            if entry.is_file:
                yield entry
            elif entry.type == FileType.Directory:
                pending_dirs.append(entry.path)


def _read_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_task_file_system(root)
    for batch in batches:
        for index, path in enumerate(batch["path"].to_pylist()):
            try:
                with file_system.open_input_file(f"{base_path}/{path}") as file:
                    content = file.read()
            except OSError:
                content = None
            yield batch.slice(index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )
