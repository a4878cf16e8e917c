"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from ringfence.catalog import STREAM_JOBS, named_queries
from ringfence.errors import RingfenceError, UsageError
from ringfence.functions.dates import LOCAL_ZONE
from ringfence.operators.batching import at_most_parts, fixed_size, target_size
from ringfence.operators.filters import Segment
from ringfence.plans.compliance.registry import DoNotCallRegistry
from ringfence.plans.enrollment.applications import ApplicationStore
from ringfence.plans.enrollment.base import enrollment_base
from ringfence.plans.enrollment.campaign import refresh_enrollment
from ringfence.plans.history.backfill import backfill_call_scores
from ringfence.plans.leads import mailing, screening, splitting, suppression
from ringfence.plans.uploads.workbooks import DRIVE_FOLDERS, read_drive_tables
from ringfence.rules import enrollment
from ringfence.rules.scopes import CALL_LIMIT, Scope
from ringfence.rules.sheets import ALL_SHEETS, SHEETS_BY_NAME
from ringfence.session import build_session
from ringfence.sinks.csv_files import DIALECTS_BY_NAME, SEMICOLON_LATIN1, read_csv
from ringfence.sinks.datasets import publish
from ringfence.sources.tables import Tables, read_stream
from ringfence.sources.warehouse import Warehouse, extract_table
from ringfence.storage import scratch_space
from ringfence.streaming.job import UpsertJob

log = logging.getLogger("ringfence")

MAX_DISPLAY_ROWS = 50
PART_SIZE_STRATEGIES = {
    "rows": fixed_size,
    "target": target_size,
    "parts": at_most_parts,
}

Options = argparse.Namespace


def _today() -> date:
    return datetime.now(ZoneInfo(LOCAL_ZONE)).date()


def _tables(spark: SparkSession, options: Options) -> Tables:
    stored_tables = Tables(spark, options.data)
    if options.drive is None:
        return stored_tables
    stored_tables.require(
        *(name for name in suppression.INPUT_TABLES if name not in options.from_drive)
    )
    report_dir = f"{options.output}/reports/{options.as_of}"
    drive_tables = read_drive_tables(
        spark, options.drive, options.from_drive, report_dir
    )
    return Tables(spark, options.data, **drive_tables)


def _count_rows_by_file(df: DataFrame) -> DataFrame:
    return df.groupBy("file_name").count().orderBy("file_name")


def run_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query and write its result if an output directory is given."""
    query = named_queries()[options.name]
    query_params = inspect.signature(query).parameters
    date_args = {
        name: day
        for name in ("as_of", "since", "day")
        if (day := getattr(options, name))
    }
    if unsupported := sorted(date_args.keys() - query_params.keys()):
        raise UsageError(
            f"{options.name} takes no --{unsupported[0].replace('_', '-')}"
        )
    if "as_of" in query_params:
        date_args.setdefault("as_of", _today())
    result_df = query(spark, options.data, **date_args)
    return (
        publish(result_df, f"{options.output}/{options.name}")
        if options.output
        else result_df
    )


def run_mailing(spark: SparkSession, options: Options) -> DataFrame:
    """Write dialer files for the callable leads in one sheet."""
    segment = Segment(options.areas, options.types, options.programs)
    mailing_spec = mailing.Mailing(SHEETS_BY_NAME[options.sheet], segment)
    tables = _tables(spark, options)
    return _count_rows_by_file(
        mailing.build_mailing(
            tables, mailing_spec, options.as_of, options.output, options.call_limit
        )
    )


def run_daily(spark: SparkSession, options: Options) -> DataFrame:
    """Write the cart, lapsed and active mailings. Rerun to resume after an interruption."""
    mailings_df = mailing.run_daily_mailings(
        _tables(spark, options),
        options.as_of,
        options.output,
        call_limit=options.call_limit,
        replan=options.replan,
    )
    return _count_rows_by_file(mailings_df)


def run_screen(spark: SparkSession, options: Options) -> DataFrame:
    """Screen one selection of leads, applying cooldowns, and write it as a dataset."""
    selection = screening.Selection(
        [SHEETS_BY_NAME[options.sheet]] if options.sheet else ALL_SHEETS,
        Segment(options.areas, options.types, program_pattern=options.program_pattern),
    )
    return screening.export_screened_lists(
        _tables(spark, options),
        options.as_of,
        options.output,
        {options.name: selection},
        options.call_limit,
    )


def run_screen_standard(spark: SparkSession, options: Options) -> DataFrame:
    """Screen the standard segments and write each as a dataset."""
    return screening.export_screened_lists(
        _tables(spark, options),
        options.as_of,
        options.output,
        call_limit=options.call_limit,
    )


def run_enrollment(spark: SparkSession, options: Options) -> DataFrame:
    """Write the dialer and message files for the enrollment campaign."""
    tables = Tables(spark, options.data)
    return refresh_enrollment(
        enrollment_base(tables.applicants, tables.calls, options.as_of, options.since),
        options.as_of,
        options.output,
        stages=options.stages,
        statuses=options.statuses,
        cap=options.cap,
        parts=options.parts,
        dialer=options.dialer,
        messages=options.messages,
    ).orderBy("file_name")


def run_split(spark: SparkSession, options: Options) -> DataFrame:
    """Split the lead sheets into dialer files, or the applicants into message files."""
    tables = Tables(spark, options.data)
    if options.kind == "dialer":
        return _count_rows_by_file(
            splitting.split_dialer_lists(tables.leads, options.output)
        )
    return _count_rows_by_file(
        splitting.split_message_list(tables.applicants, options.output)
    )


def run_split_file(spark: SparkSession, options: Options) -> DataFrame:
    """Split a CSV or Parquet input into files of a given size, preserving columns and row order."""
    dialect = DIALECTS_BY_NAME[options.dialect]
    part_size = PART_SIZE_STRATEGIES[options.by](options.number)
    if options.path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(options.path)
        order_by = [col("_metadata.file_path"), col("_metadata.row_index")]
    else:
        df = read_csv(spark, options.path, dialect)
        order_by = [col("_metadata.file_path"), monotonically_increasing_id()]
    files_df = splitting.split_table(
        df, order_by, part_size, options.output, options.name, dialect
    )
    return files_df.orderBy("file_name")


def run_backfill(spark: SparkSession, options: Options) -> DataFrame:
    """Backfill the call suppression list for each month start in a range of run dates."""
    calls_df = Tables(spark, options.data).calls
    suppression_df = backfill_call_scores(
        calls_df, options.first, options.last, options.output, redo=options.redo
    )
    return suppression_df.groupBy("run_date").count().orderBy("run_date")


def run_registry(spark: SparkSession, options: Options) -> DataFrame:
    """Update the stored do-not-call registry to the run date."""
    tables = Tables(spark, options.data)
    registry = DoNotCallRegistry(spark, options.output)
    registry.bring_to(options.as_of, tables.calls, tables.blacklist)
    return registry.read().groupBy("blacklisted").count()


def run_merge_applicants(spark: SparkSession, options: Options) -> DataFrame:
    """Merge the applicants extract from the data directory into the applications table."""
    store = ApplicationStore(spark, options.output)
    store.merge(Tables(spark, options.data).applicants)
    return store.read().groupBy("person_stage").count()


def run_extract(spark: SparkSession, options: Options) -> DataFrame:
    """Extract a table from the warehouse configured by the spark.ringfence.warehouse.* settings."""
    date_col, start_date = options.since or (None, None)
    extracted_df = extract_table(
        Warehouse.from_settings(spark),
        options.table,
        options.output,
        split_column=options.split_column,
        scope=date_col and Scope(date_col, since=date.fromisoformat(start_date)),
        connections=options.connections,
    )
    return extracted_df.groupBy().count()


def run_stream(spark: SparkSession, options: Options) -> DataFrame:
    """Incrementally update a table from Parquet files arriving in <data>/<table>.parquet/."""
    job = STREAM_JOBS[options.job](
        Tables(spark, options.data), options.output, options.as_of
    )
    streams = (
        read_stream(
            spark, name, f"{options.data}/{name}.parquet", options.files_per_batch
        )
        for name in job.inputs
    )
    job.start(*streams, interval=options.interval).awaitTermination()
    return job.result()


def run_compact(spark: SparkSession, options: Options) -> DataFrame:
    """Compact a stream's table into a snapshot for faster reads. The stream can keep running."""
    job = STREAM_JOBS[options.job](Tables(spark), options.output)
    job.table.compact()
    return job.result().groupBy().count()


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    parsers = {
        name: argparse.ArgumentParser(add_help=False)
        for name in ("data", "output", "date", "suppression", "segment")
    }
    parsers["data"].add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    parsers["output"].add_argument("--output", required=True, help="folder to write to")
    parsers["date"].add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=_today(),
        help="run date, as 2026-06-01 (default: today)",
    )
    parsers["suppression"].add_argument("--call-limit", type=int, default=CALL_LIMIT)
    parsers["suppression"].add_argument(
        "--drive", help="root folder of the shared drive"
    )
    parsers["suppression"].add_argument(
        "--from-drive",
        nargs="+",
        choices=DRIVE_FOLDERS,
        default=["mailing_files"],
        help="the tables to take from --drive instead of --data",
    )
    parsers["segment"].add_argument("--areas", nargs="+")
    parsers["segment"].add_argument("--types", nargs="+")
    return parsers


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringfence")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    parent_parsers = _build_parent_parsers()

    def add_command(name: str, handler: Callable, groups: str) -> Callable:
        parents = [parent_parsers[group] for group in groups.split()]
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    subparsers.add_parser("list", help="List the named queries.")

    add_arg = add_command("query", run_query, "data")
    add_arg("name", choices=named_queries(), metavar="NAME")
    add_arg(
        "--output", help="folder in which to store the result under the query's name"
    )
    add_arg(
        "--as-of",
        type=date.fromisoformat,
        help="run date, if it has one (default: today)",
    )
    add_arg(
        "--since", type=date.fromisoformat, help="first day of a dialer or sales report"
    )
    add_arg(
        "--day",
        type=date.fromisoformat,
        help="the one day to show of disposition_share",
    )

    add_arg = add_command(
        "mailing", run_mailing, "data output date suppression segment"
    )
    add_arg("--sheet", choices=SHEETS_BY_NAME, required=True)
    add_arg("--programs", nargs="+")

    add_arg = add_command("daily-run", run_daily, "data output date suppression")
    add_arg(
        "--replan", action="store_true", help="plan the day afresh instead of resuming"
    )

    add_arg = add_command("screen", run_screen, "data output date suppression segment")
    add_arg("--sheet", choices=SHEETS_BY_NAME)
    add_arg("--program-pattern", help="regular expression to search for in the program")
    add_arg("--name", default="screened", help="name of the data set")

    add_command("screen-standard", run_screen_standard, "data output date suppression")

    add_arg = add_command("enrollment", run_enrollment, "data output date")
    add_arg("--since", type=date.fromisoformat, default=enrollment.INTAKE_START)
    add_arg(
        "--stages", nargs="+", default=enrollment.FUNNEL_STATUSES, help="in any case"
    )
    add_arg("--statuses", nargs="+", help="as the base spells them")
    add_arg("--cap", type=int, default=enrollment.CONTACT_CAP)
    add_arg(
        "--no-cap",
        dest="cap",
        action="store_const",
        const=None,
        help="set no contact cap",
    )
    add_arg("--parts", type=int, default=enrollment.MESSAGE_PARTS)
    add_arg("--dialer", action=argparse.BooleanOptionalAction, default=True)
    add_arg("--messages", action=argparse.BooleanOptionalAction, default=True)

    add_arg = add_command("split", run_split, "data output")
    add_arg("kind", choices=["dialer", "messages"])

    add_arg = add_command("split-file", run_split_file, "output")
    add_arg("path", help="a CSV file or a Parquet table")
    add_arg("--name", default="lista", help="what the names of the files begin with")
    add_arg(
        "--dialect",
        choices=DIALECTS_BY_NAME,
        default=SEMICOLON_LATIN1.name,
        help="of all CSV",
    )
    add_arg(
        "--by",
        choices=PART_SIZE_STRATEGIES,
        default="target",
        help="what --number stands for",
    )
    add_arg("--number", type=int, default=splitting.DIALER_TARGET_ROWS)

    add_arg = add_command("backfill", run_backfill, "data output")
    add_arg("first", type=date.fromisoformat)
    add_arg("last", type=date.fromisoformat)
    add_arg(
        "--redo", action="store_true", help="replace the dates that are already stored"
    )

    add_command("registry", run_registry, "data output date")
    add_command("merge-applicants", run_merge_applicants, "data output")

    add_arg = add_command("extract", run_extract, "output")
    add_arg("table")
    add_arg(
        "--split-column",
        required=True,
        help="integer column by which to divide the read",
    )
    add_arg("--since", nargs=2, metavar=("COLUMN", "DATE"))
    add_arg("--connections", type=int, default=8)

    add_arg = add_command("stream", run_stream, "data output date")
    add_arg("job", choices=STREAM_JOBS)
    add_arg(
        "--interval", help='keep running, with a batch every "1 minute" or the like'
    )
    add_arg("--files-per-batch", type=int)

    add_arg = add_command("compact", run_compact, "output")
    add_arg(
        "job",
        choices=[
            name for name, job in STREAM_JOBS.items() if issubclass(job, UpsertJob)
        ],
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name:28} {query.__doc__}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"ringfence {options.command}")
    try:
        with scratch_space(spark):
            options.run(spark, options).show(MAX_DISPLAY_ROWS, truncate=80)
    except RingfenceError as error:
        log.error("%s", error)
        return 1
    return 0
