"""Named queries over the files on the shared drive."""

from pyspark.sql import DataFrame, SparkSession

from ringfence.plans.uploads import in_flight, workbooks
from ringfence.plans.uploads.in_flight import UPLOAD_FOLDER
from ringfence.sources import drive
from ringfence.sources.drive import ParsedFiles
from ringfence.sources.tables import Tables
from ringfence.storage import new_scratch_path


def _report_unread_files(parsed: ParsedFiles) -> ParsedFiles:
    return parsed.reported(
        f"{new_scratch_path(parsed.chunks.sparkSession, 'reports')}/unread_files"
    )


def read_mailing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every cell of the upload folder's text files, which vary in delimiter and schema."""
    files = Tables(spark, data_dir).mailing_files
    parsed = drive.parse_files(
        drive.select_files(files, UPLOAD_FOLDER, drive.TEXT_EXTENSIONS)
    )
    return _report_unread_files(parsed).cells().drop("sheet")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every cell of the lead workbooks and each uploaded workbook's first sheet as strings."""
    files = Tables(spark, data_dir).mailing_files
    uploaded = drive.parse_files(drive.select_files(files, UPLOAD_FOLDER, [".xlsx"]))
    lead_sheets = workbooks.read_lead_workbooks(files)
    return _report_unread_files(
        ParsedFiles(uploaded.chunks.unionByName(lead_sheets.chunks))
    ).cells()


def workbook_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the lead workbooks into one leads table with row IDs, usable by any mailing job."""
    lead_sheets = workbooks.read_lead_workbooks(Tables(spark, data_dir).mailing_files)
    return workbooks.build_leads_table(_report_unread_files(lead_sheets))


def in_flight_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phones the dialer is already calling, deduplicated across all loaded files."""
    files = Tables(spark, data_dir).mailing_files
    return in_flight.in_flight_list(in_flight.read_uploads(files))


def mailing_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the upload folder with its skip reason or record counts."""
    files = Tables(spark, data_dir).mailing_files
    return in_flight.audit_uploads(files, new_scratch_path(spark, "reports"))


def mailing_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of phones dialed in each loaded file, to identify exhausted lists."""
    tables = Tables(spark, data_dir)
    return in_flight.mailing_penetration(
        in_flight.read_uploads(tables.mailing_files), tables.calls
    )
