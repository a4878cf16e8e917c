"""Build and export the enrollment campaign's dialer and message files for each institution."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, upper

from ringfence.concurrency import run_concurrently
from ringfence.errors import ExportError
from ringfence.functions.text import first_name
from ringfence.operators.aggregates import filter_by_group_size
from ringfence.operators.batching import at_most_parts, batch
from ringfence.operators.columns import (
    project_to_layout,
    require_columns,
    union_by_name,
)
from ringfence.operators.filters import (
    Choices,
    as_list,
    filter_contact_cap,
    isin_ignore_case,
)
from ringfence.rules import enrollment as rules
from ringfence.rules.layouts import (
    ENROLLMENT_FIELDS,
    ENROLLMENT_SOURCES,
    MESSAGE_FIELDS,
)
from ringfence.sinks.csv_files import SEMICOLON_UTF8, SEMICOLON_UTF8_BOM
from ringfence.sinks.named_files import write_named_files
from ringfence.storage import materialize


@dataclass(frozen=True)
class ExportResult:
    """The exported rows and a manifest with one row per file."""

    rows: DataFrame
    manifest: DataFrame


def filter_funnel(
    base: DataFrame, stages: Choices = None, statuses: Choices = None
) -> DataFrame:
    """Filter by `stages` (case-insensitive) and `statuses` (exact match). None disables a filter."""
    require_columns(base, ["status"], "the enrollment base")
    if stages is not None:
        base = base.filter(isin_ignore_case("status", stages))
    return (
        base if statuses is None else base.filter(col("status").isin(as_list(statuses)))
    )


def route_campaign(base: DataFrame) -> DataFrame:
    """Add each institution's dialer `campaign_id` and drop rows that have none."""
    return base.withColumn("campaign_id", rules.ROUTING("ies")).dropna(
        subset="campaign_id"
    )


def build_dialer_lists(
    base: DataFrame, as_of: date, cap: int | None = rules.CONTACT_CAP
) -> DataFrame:
    """Build one list per institution and status from applicants with at most `cap` messages."""
    within_cap = filter_contact_cap(
        route_campaign(base), "qtd_hsm", cap, inclusive=True
    )
    template = f"CAP_OPS_%d_%s_{as_of.year}{as_of.month}{as_of.day}_%s_Vol%d.csv"
    file_name = upper(
        format_string(template, "campaign_id", "ies", "status", "group_rows")
    )
    size_filtered = filter_by_group_size(
        within_cap, ["ies", "status"], rules.MIN_DIALER_ROWS
    )
    with_file_name = size_filtered.withColumn("file_name", file_name)
    passthrough_columns = ["row_id", "file_name", "campaign_id"]
    return project_to_layout(
        with_file_name, ENROLLMENT_FIELDS, ENROLLMENT_SOURCES, passthrough_columns
    )


def build_message_lists(
    base: DataFrame,
    as_of: date,
    cap: int | None = rules.CONTACT_CAP,
    parts: int = rules.MESSAGE_PARTS,
) -> DataFrame:
    """Build up to `parts` lists per institution from applicants with fewer than `cap` messages."""
    below_cap = filter_contact_cap(
        route_campaign(base), "qtd_hsm", cap, inclusive=False
    )
    template = (
        f"CAP_OPS_GERAL_HSM_{as_of.day}_{as_of.month}_{as_of.year}_%s_Vol%d_Pt%d.csv"
    )
    return (
        batch(below_cap, ["ies"], ["row_id"], at_most_parts(parts))
        .filter(col("group_rows") >= rules.MIN_MESSAGE_ROWS)
        .select(
            "row_id",
            format_string(template, "ies", "part_rows", "part").alias("file_name"),
            "ies",
            col("part").cast("int"),
            "celular",
            first_name("nome").alias("nome"),
        )
    )


def _build_manifest(
    files: DataFrame, rows: DataFrame, kind: str, status: str, part: str
) -> DataFrame:
    file_metadata = rows.selectExpr(
        "file_name",
        f"'{kind}' AS kind",
        "ies AS ies",
        f"CAST({status} AS STRING) AS status",
        f"CAST({part} AS INT) AS part",
    )
    return file_metadata.distinct().join(files, "file_name")


def export_dialer_lists(
    base: DataFrame, as_of: date, output_dir: str, cap: int | None = rules.CONTACT_CAP
) -> ExportResult:
    """Write the dialer lists as CSV files. Materialize `base` first, as it is read several times."""
    rows = build_dialer_lists(base, as_of, cap)
    files = write_named_files(
        rows,
        output_dir,
        columns=ENROLLMENT_FIELDS,
        order="row_id",
        dialect=SEMICOLON_UTF8_BOM,
        export=f"enrollment-dialer-{as_of}",
    )
    return ExportResult(
        rows,
        _build_manifest(files, rows, "dialer", status="ANO_MAIOR_NOTA", part="NULL"),
    )


def export_message_lists(
    base: DataFrame,
    as_of: date,
    output_dir: str,
    cap: int | None = rules.CONTACT_CAP,
    parts: int = rules.MESSAGE_PARTS,
) -> ExportResult:
    """Write the message lists as CSV files. Materialize `base` first, as it is read several times."""
    rows = materialize(build_message_lists(base, as_of, cap, parts))
    files = write_named_files(
        rows,
        output_dir,
        columns=MESSAGE_FIELDS,
        order="row_id",
        dialect=SEMICOLON_UTF8,
        export=f"enrollment-messages-{as_of}",
    )
    return ExportResult(
        rows, _build_manifest(files, rows, "message", status="NULL", part="part")
    )


def refresh_enrollment(
    base: DataFrame,
    as_of: date,
    output_dir: str,
    *,
    stages: Choices = rules.FUNNEL_STATUSES,
    statuses: Choices = None,
    cap: int | None = rules.CONTACT_CAP,
    parts: int = rules.MESSAGE_PARTS,
    dialer: bool = True,
    messages: bool = True,
) -> DataFrame:
    """Materialize the base, write <output_dir>/dialer and /messages, and return the manifest.

    If one export fails to write its files, the other still completes before the error is raised.
    """
    if not (dialer or messages):
        raise ValueError("switch on at least one of the dialer and message outputs")
    filtered_base = materialize(filter_funnel(base, stages, statuses))
    errors = []

    def try_export(
        export_fn: Callable[..., ExportResult], subdir: str, *args: int | None
    ) -> ExportResult | None:
        try:
            return export_fn(filtered_base, as_of, f"{output_dir}/{subdir}", *args)
        except ExportError as error:
            errors.append(str(error))
            return None

    tasks = []
    if dialer:
        tasks.append(partial(try_export, export_dialer_lists, "dialer", cap))
    if messages:
        tasks.append(partial(try_export, export_message_lists, "messages", cap, parts))
    results = run_concurrently(base.sparkSession, tasks)
    if errors:
        raise ExportError("\n".join(errors))
    return union_by_name(result.manifest for result in results)
