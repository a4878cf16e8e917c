"""Streaming ingestion of dialer logs and uploaded lists."""

from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from ringfence.concurrency import run_concurrently
from ringfence.functions import phones
from ringfence.functions.dates import day_of, month_of
from ringfence.plans.uploads.in_flight import PHONE_COLUMN, parse_uploads
from ringfence.sinks.datasets import staging
from ringfence.sinks.stored_tables import AppendOnlyTable
from ringfence.sources.drive import cell
from ringfence.sources.schemas import SCHEMAS
from ringfence.storage import Folder, materialize
from ringfence.streaming.job import StreamJob, UpsertJob

ACCEPTED = "accepted"


def _validated_call_schema() -> str:
    return f"{SCHEMAS['calls'].toDDL()}, phone string, call_date date, verdict string"


def _verdict() -> Column:
    start_time = col("start_agent_date")
    return (
        when(start_time.isNull(), "no_start")
        .when(~phones.is_dialable("phone"), "bad_phone")
        .when(col("campaign_id").isNull(), "no_campaign")
        .when(
            (col("end_agent_date") < start_time) | (col("wrap_duration") < 0),
            "bad_times",
        )
        .otherwise(ACCEPTED)
    )


def _write_partitioned_calls(folder: Folder, calls: DataFrame) -> DataFrame:
    """Write calls in one pass, partitioned by validation status, and read them back.

    Accepted calls are further partitioned by month.
    """
    is_accepted = col("verdict") == ACCEPTED
    labeled_df = calls.drop("day").withColumns(
        {
            "pile": when(is_accepted, ACCEPTED).otherwise("rejected"),
            "month": when(is_accepted, month_of("call_date")),
        }
    )
    # Rebalance so that small months get a single file while large months are still split.
    labeled_df.hint("rebalance", "month").write.parquet(
        folder.uri, partitionBy=["pile", "month"]
    )
    written_df = calls.sparkSession.read.schema(labeled_df.schema).parquet(folder.uri)
    return written_df.withColumn("day", col("call_date"))


class CallIngest(StreamJob):
    """Deduplicates calls and appends them to `accepted` (partitioned by month) or `quarantine`."""

    @cached_property
    def accepted(self) -> AppendOnlyTable:
        schema = f"{_validated_call_schema()}, month date"
        return AppendOnlyTable(
            self.spark, f"{self.output_dir}/accepted", schema, ["month"]
        )

    @cached_property
    def quarantine(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.output_dir}/quarantine", _validated_call_schema()
        )

    def prepare(self, calls: DataFrame) -> DataFrame:
        return (
            calls.withColumn("phone", phones.canonical("phone_number"))
            .withColumn("call_date", day_of("start_agent_date"))
            .withColumn("verdict", _verdict())
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        calls = batch.withColumn("day", col("call_date"))
        ledger = self.ledger("call_id long, day date")
        with staging(self.spark, self.output_dir) as staging_dir:
            new_calls, _ = ledger.admit(
                calls,
                ["call_id"],
                batch_id,
                partial(_write_partitioned_calls, staging_dir),
            )
            rejected_calls = new_calls.filter(col("pile") != ACCEPTED).select(
                *batch.columns
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self.accepted.adopt(
                        staging_dir / f"pile={ACCEPTED}", batch_id
                    ),
                    lambda: self.quarantine.append(rejected_calls, batch_id),
                ],
            )

    def result(self) -> DataFrame:
        all_calls = (
            self.accepted.read().drop("month").unionByName(self.quarantine.read())
        )
        return all_calls.select("call_id", "phone", "call_date", "verdict")


class InFlight(UpsertJob):
    """Tracks load counts and first and last load times per phone number as dialer files arrive.

    Files are deduplicated by path. Read and parse errors are appended to `problems`.
    """

    inputs = ("mailing_files",)
    keys = ("fone_1",)
    schema = (
        "fone_1 string, record_count long, file_count long, "
        "first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"
    )

    @cached_property
    def problems(self) -> AppendOnlyTable:
        schema = "path string, sheet string, problem string, row_no long, cells array<string>"
        return AppendOnlyTable(self.spark, f"{self.output_dir}/problems", schema)

    def prepare(self, files: DataFrame) -> DataFrame:
        """Aggregate uploaded files into one row per phone number and one row per parse error."""
        records = parse_uploads(files.dropDuplicates(["path"])).with_problems()
        phone = when(~col("rejected"), phones.canonical(cell(PHONE_COLUMN))).alias(
            "fone_1"
        )
        phones_df = records.select("path", "modified_at", phone, "problem")
        return (
            phones_df.dropna(how="all", subset=["fone_1", "problem"])
            .mapInArrow(
                _mark_first_in_file, f"{phones_df.schema.toDDL()}, is_first boolean"
            )
            .groupBy("fone_1", "problem")
            .agg(
                count("*").alias("record_count"),
                count_if("is_first").alias("file_count"),
                F.min("modified_at").alias("first_loaded_at"),
                F.max("modified_at").alias("last_loaded_at"),
            )
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        changes_df = materialize(batch)
        self.problems.append(
            changes_df.dropna(subset="problem").select("problem.*"), batch_id
        )
        self.table.apply(changes_df.dropna(subset="fone_1"), batch_id)


def _mark_first_in_file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag the first occurrence of each phone number within each file.

    Streaming aggregations do not support distinct counts, so these flags are counted instead.
    This relies on the parser emitting each file's records contiguously.
    """
    current_path, seen_phones = None, set()
    for batch in batches:
        is_first_flags = []
        for path, phone in zip(batch["path"].to_pylist(), batch["fone_1"].to_pylist()):
            if path != current_path:
                current_path, seen_phones = path, set()
            is_first_flags.append(phone not in seen_phones)
            seen_phones.add(phone)
        yield batch.append_column("is_first", pa.array(is_first_flags, pa.bool_()))
