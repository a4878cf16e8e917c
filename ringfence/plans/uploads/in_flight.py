"""In-flight dialer lists: loaded phones, upload audit and list penetration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from ringfence.functions import phones
from ringfence.functions.dates import day_of
from ringfence.operators.filters import filter_time_window
from ringfence.operators.joins import join_lookup
from ringfence.operators.ranking import first_per_key
from ringfence.plans.events import deduplicate_calls, get_timestamped_calls
from ringfence.sources import drive
from ringfence.sources.drive import ParsedFiles
from ringfence.storage import materialize, new_scratch_path

UPLOAD_FOLDER = "upload"
UPLOAD_TYPES = (*drive.TEXT_EXTENSIONS, ".xlsx")
PHONE_COLUMN = "fone_1"
DETAIL_COLUMNS = ("e_mail", "fone_2", "data_importa__o")


def parse_uploads(files: DataFrame) -> ParsedFiles:
    upload_files = drive.select_files(files, UPLOAD_FOLDER, UPLOAD_TYPES)
    parsed = drive.parse_files(upload_files, columns=[PHONE_COLUMN, *DETAIL_COLUMNS])
    return parsed.requiring(lit([PHONE_COLUMN]))


def read_uploads(files: DataFrame, report_dir: str | None = None) -> ParsedFiles:
    """Read the dialer lists, logging unreadable files or records and files with no phone column.

    The error report is written to `report_dir`, which defaults to a scratch directory.
    """
    report_dir = report_dir or new_scratch_path(files.sparkSession, "reports")
    return parse_uploads(files).reported(f"{report_dir}/unread_uploads")


def get_loaded_records(uploads: ParsedFiles) -> DataFrame:
    """Return the records that have a phone number, adding its canonical form as `phone`."""
    return (
        uploads.columns([PHONE_COLUMN, *DETAIL_COLUMNS])
        .filter(phones.has_digit(PHONE_COLUMN))
        .withColumn("phone", phones.canonical(PHONE_COLUMN))
    )


def _get_first_record_per_phone(uploads: ParsedFiles) -> DataFrame:
    first_records = first_per_key(
        get_loaded_records(uploads), ["phone"], ["path", "row_no"]
    )
    return first_records.withColumn("file_name", drive.file_name())


def in_flight_list(uploads: ParsedFiles) -> DataFrame:
    """Deduplicate the loaded records by phone, keeping the first by path and row number."""
    phone = col("phone").alias(PHONE_COLUMN)
    return _get_first_record_per_phone(uploads).select(
        phone, *DETAIL_COLUMNS, "file_name"
    )


def audit_uploads(files: DataFrame, report_dir: str) -> DataFrame:
    """Report the status of every file under the upload folder and quarantine rejected records.

    Phones in a skipped file or record could be duplicated in a new mailing.
    """
    has_header = col("problem").isNull()
    accepted = F.filter("records", lambda record: ~record["rejected"])
    with_phone = F.filter(
        accepted,
        lambda record: phones.has_digit(drive.cell(PHONE_COLUMN, record["cells"])),
    )
    file_stats = (
        read_uploads(files, report_dir)
        .chunks.filter(has_header)
        .groupBy("path")
        .agg(
            bool_or(array_position("header", PHONE_COLUMN) > 0).alias(
                "has_phone_column"
            ),
            F.sum(size(accepted)).alias("records"),
            F.sum(size("records") - size(accepted)).alias("rejected"),
            F.sum(size(with_phone)).alias("with_phone"),
        )
    )
    status = (
        when(~drive.is_directly_in(UPLOAD_FOLDER), "subfolder")
        .when(drive.is_hidden(), "hidden")
        .when(~drive.has_extension(UPLOAD_TYPES), "other_type")
        .when(col("has_phone_column").isNull(), "unreadable")
        .when(~col("has_phone_column"), "no_phone_column")
        .otherwise("ok")
    )
    return (
        files.filter(col("path").startswith(f"{UPLOAD_FOLDER}/"))
        .join(file_stats, "path", "left")
        .select("path", status.alias("status"), "records", "rejected", "with_phone")
        .fillna(0)
    )


def mailing_penetration(uploads: ParsedFiles, calls: DataFrame) -> DataFrame:
    """Count the phones in each file that were dialed and reached since it was last modified."""
    loaded = materialize(
        _get_first_record_per_phone(uploads).select("phone", "file_name", "modified_at")
    )
    (first_day,) = loaded.agg(F.min(day_of("modified_at"))).first()
    recent_calls = filter_time_window(calls, "start_agent_date", since=first_day)
    calls_since_load = join_lookup(
        get_timestamped_calls(recent_calls), loaded, ["phone"], "inner"
    ).filter(col("start_agent_date") >= col("modified_at"))
    call_stats = (
        deduplicate_calls(calls_since_load, "phone", "answered")
        .groupBy("phone")
        .agg(count("*").alias("attempts"), bool_or("answered").alias("answered"))
    )
    return (
        loaded.join(call_stats, "phone", "left")
        .groupBy("file_name")
        .agg(
            count("*").alias("phones"),
            count("attempts").alias("dialed"),
            count_if("answered").alias("reached"),
            coalesce(F.sum("attempts"), lit(0)).alias("attempts"),
        )
        .withColumn("penetration", col("dialed") / col("phones"))
    )
