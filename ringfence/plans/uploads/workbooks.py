"""Load leads and the blacklist directly from their source workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from ringfence.errors import MissingInputError
from ringfence.functions.dates import format_excel_serial_date
from ringfence.operators.running import with_row_number
from ringfence.plans.uploads.in_flight import UPLOAD_FOLDER
from ringfence.rules.sheets import ALL_SHEETS, DATE_COLUMNS, SHEETS_BY_NAME
from ringfence.sources import drive
from ringfence.sources.drive import ParsedFiles
from ringfence.storage import materialize

BUILDER_FOLDER = "builder"
BLACKLIST_FOLDER = "blacklist"
# Source folder for each input table that can be read from the drive.
DRIVE_FOLDERS = {
    "mailing_files": UPLOAD_FOLDER,
    "leads": BUILDER_FOLDER,
    "blacklist": BLACKLIST_FOLDER,
}


def read_lead_workbooks(files: DataFrame) -> ParsedFiles:
    """Parse the lead sheets of every workbook in the builder folder, flagging missing columns."""
    workbooks = drive.select_files(files, BUILDER_FOLDER, drive.WORKBOOK_EXTENSIONS)
    required_columns = (
        when(col("sheet") == sheet.name, lit([*sheet.columns])) for sheet in ALL_SHEETS
    )
    return drive.parse_files(workbooks, list(SHEETS_BY_NAME)).requiring(
        coalesce(*required_columns)
    )


def _with_row_ids(records: DataFrame) -> DataFrame:
    numbered = with_row_number(materialize(records), [], ["path", "sheet", "row_no"])
    return numbered.withColumnRenamed("position", "row_id")


def build_leads_table(workbooks: ParsedFiles) -> DataFrame:
    """Build the `leads` table from the lead workbooks, assigning row IDs by path, sheet and row.

    Date cells, stored as Excel serial numbers, are formatted as strings like 2026-06-01 12:00:00.
    """
    columns = list(
        dict.fromkeys(column for sheet in ALL_SHEETS for column in sheet.columns)
    )
    leads = _with_row_ids(workbooks.columns(columns)).select(
        "row_id", "sheet", *columns
    )
    return leads.withColumns(
        {name: format_excel_serial_date(name) for name in DATE_COLUMNS}
    )


def build_blacklist_table(files: DataFrame) -> DataFrame:
    """Build the `blacklist` table from the workbooks and text files in the blacklist folder.

    A blacklisted phone must never be called, so any unreadable input raises MissingInputError.
    """
    source_files = drive.select_files(
        files, BLACKLIST_FOLDER, drive.WORKBOOK_EXTENSIONS + drive.TEXT_EXTENSIONS
    )
    parsed = drive.parse_files(source_files).requiring(lit(["telefone"]))
    parsed = ParsedFiles(materialize(parsed.chunks))
    if parsed.chunks.isEmpty():
        raise MissingInputError(f"the drive has no list in {BLACKLIST_FOLDER}/")
    if first_error := parsed.problems().first():
        raise MissingInputError(f"blacklist {first_error.path}: {first_error.problem}")
    return _with_row_ids(parsed.columns(["telefone"])).select("row_id", "telefone")


def read_drive_tables(
    spark: SparkSession, root: str, table_names: Sequence[str], report_dir: str
) -> dict[str, DataFrame]:
    """Read the requested DRIVE_FOLDERS tables from the files under `root`, to pass to `Tables`.

    Unreadable lead workbooks and sheets are reported in `report_dir`.
    """
    tables = {
        name: drive.scan_drive(spark, root, DRIVE_FOLDERS[name]) for name in table_names
    }
    if "blacklist" in tables:
        tables["blacklist"] = build_blacklist_table(tables["blacklist"])
    if "leads" in tables:
        workbooks = read_lead_workbooks(tables["leads"]).reported(
            f"{report_dir}/unread_workbooks"
        )
        tables["leads"] = build_leads_table(workbooks)
    return tables
