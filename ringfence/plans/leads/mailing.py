"""Main job: convert raw leads into dialer files of at most 500 callable leads each."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    get,
    lit,
    posexplode,
    upper,
    when,
)

from ringfence.concurrency import run_concurrently
from ringfence.functions.matching import Labels
from ringfence.operators.aggregates import key_diagnostics
from ringfence.operators.batching import batch, fixed_size
from ringfence.operators.columns import project_to_layout, require_columns
from ringfence.operators.filters import Segment, as_list
from ringfence.operators.joins import exclude_listed_rows
from ringfence.operators.ranking import first_per_key
from ringfence.plans.leads.cleaning import clean_leads, lead_sort_order, standardize
from ringfence.plans.leads.suppression import INPUT_TABLES, build_suppression_lists
from ringfence.rules.layouts import DIALER_FIELDS, DIALER_SOURCES
from ringfence.rules.scopes import CALL_LIMIT
from ringfence.rules.sheets import ACTIVE, CART, COMMON_COLUMNS, LAPSED, Sheet
from ringfence.sinks.csv_files import SEMICOLON_LATIN1
from ringfence.sinks.datasets import publish
from ringfence.sinks.named_files import write_named_files
from ringfence.sources.tables import Tables
from ringfence.storage import Folder, materialize

log = logging.getLogger(__name__)

MAILING_CAMPAIGN = 1605
ROWS_PER_FILE = 500

# Default file name labels for mailings with no area or type filter.
ANY_AREA = "Geral"
SHEET_TYPE = {LAPSED: "Inativa", ACTIVE: "Ativa", CART: "Carrinho"}

# The professional areas of the subscriber base.
SUBSCRIBER_AREAS = (
    "Enfermagem",
    "Fisioterapia",
    "Medicina",
    "Saúde Mental",
    "Pediatria",
    "Psiquiatria",
    "Nutrição",
    "Veterinária",
    "Multi",
)


@dataclass(frozen=True)
class Mailing:
    """A segment of one sheet, written as one series of files per area.

    If the segment has no area filter, a sheet with inferred areas gets one series per area. Other
    sheets get a single series because their areas are entered manually.
    """

    sheet: Sheet
    segment: Segment = Segment()

    @property
    def type_label(self) -> str:
        return "-".join(as_list(self.segment.types)) or SHEET_TYPE[self.sheet]

    @property
    def name(self) -> str:
        return "-".join(
            [self.sheet.name, *as_list(self.segment.areas), self.type_label]
        )

    def series(self) -> Column:
        """Return the <area>_<type> file name label, or null for leads outside this mailing."""
        if self.segment.areas is not None:
            area_labels = {area.upper(): area for area in as_list(self.segment.areas)}
            area = Labels.exact(area_labels)(upper("area"))
        else:
            area = col("area") if self.sheet.infers_area else lit(ANY_AREA)
        in_mailing = (col("sheet") == self.sheet.name) & self.segment.condition()
        return when(in_mailing, concat(area, lit(f"_{self.type_label}")))


CART_MAILING = Mailing(CART)
LAPSED_MAILING = Mailing(LAPSED, Segment("Enfermagem", "Inativo"))
ACTIVE_MAILING = Mailing(ACTIVE, Segment(SUBSCRIBER_AREAS))
DAILY_MAILINGS = (CART_MAILING, LAPSED_MAILING, ACTIVE_MAILING)


def plan_mailings(
    tables: Tables,
    mailings: Sequence[Mailing],
    as_of: date,
    call_limit: int,
    report_dir: str,
) -> DataFrame:
    """Assign each callable lead a `mailing` name, `file_name` and `position`.

    Sheets are cleaned before segment filtering, so a phone belongs to only one segment. It is
    assigned to the first matching mailing. Nothing is written if an input is missing.
    """
    tables.require("leads", *INPUT_TABLES)
    sheets = list(dict.fromkeys(mailing.sheet for mailing in mailings))
    sheet_columns = [column for sheet in sheets for column in sheet.columns]
    passthrough_columns = list(
        dict.fromkeys(["row_id", "sheet", *COMMON_COLUMNS, *sheet_columns])
    )
    standardized = standardize(
        require_columns(tables.leads, sheet_columns, "leads"), sheets
    )
    suppression_lists = build_suppression_lists(tables, as_of, call_limit, report_dir)

    series = array(*(mailing.series() for mailing in mailings))
    candidates = (
        clean_leads(standardized)
        .select(*passthrough_columns, posexplode(series).alias("priority", "series"))
        .dropna(subset="series")
    )
    eligible = exclude_listed_rows(candidates, suppression_lists)
    if len(mailings) > 1:
        eligible = first_per_key(eligible, ["phone"], ["priority"])

    materialized, _ = run_concurrently(
        tables.spark,
        [
            partial(materialize, eligible),
            partial(_report_key_diagnostics, standardized, report_dir),
        ],
    )
    batched = batch(
        materialized,
        ["priority", "series"],
        lead_sort_order(),
        fixed_size(ROWS_PER_FILE),
    )
    file_name_template = f"_{MAILING_CAMPAIGN}_%s_{as_of:%d%m%Y}_V%d_pt%d.csv"
    return batched.select(
        get(lit([mailing.name for mailing in mailings]), col("priority")).alias(
            "mailing"
        ),
        format_string(file_name_template, "series", "part_rows", "part").alias(
            "file_name"
        ),
        "position",
        lit(as_of).alias("run_date"),
        *passthrough_columns,
    )


def _report_key_diagnostics(standard: DataFrame, report_dir: str) -> None:
    report = publish(
        key_diagnostics(standard, "copy", by=["sheet"]), f"{report_dir}/lead_keys"
    )
    if log.isEnabledFor(logging.INFO):
        for row in report.collect():
            log.info(
                "%s: %d rows; copy is null in %d, blank in %d and repeated in %d", *row
            )


def _to_dialer_layout(planned_leads: DataFrame, mailing: Mailing) -> DataFrame:
    column_mapping = DIALER_SOURCES[mailing.sheet]
    return project_to_layout(
        planned_leads, DIALER_FIELDS, column_mapping, keep=["file_name", "position"]
    )


def _write_files(
    dialer_df: DataFrame, mailing: Mailing, as_of: date, output_dir: str
) -> DataFrame:
    return write_named_files(
        dialer_df,
        output_dir,
        columns=DIALER_FIELDS,
        order="position",
        dialect=SEMICOLON_LATIN1,
        export=f"{mailing.name}-{as_of}",
    )


def build_mailing(
    tables: Tables,
    mailing: Mailing,
    as_of: date,
    output_dir: str,
    call_limit: int = CALL_LIMIT,
) -> DataFrame:
    """Write one mailing's dialer files to `output_dir`, and return their rows.

    The sheet's key diagnostics and any unreadable files loaded in the dialer are reported under
    <output_dir>/reports/<as_of>/<mailing name>.
    """
    report_dir = f"{output_dir}/reports/{as_of}/{mailing.name}"
    planned_leads = plan_mailings(tables, [mailing], as_of, call_limit, report_dir)
    dialer_df = _to_dialer_layout(planned_leads, mailing)
    _write_files(dialer_df, mailing, as_of, output_dir)
    return dialer_df


def run_daily_mailings(
    tables: Tables,
    as_of: date,
    output_dir: str,
    mailings: Sequence[Mailing] = DAILY_MAILINGS,
    call_limit: int = CALL_LIMIT,
    *,
    replan: bool = False,
) -> DataFrame:
    """Write mailings with phones deduplicated across them, and return the file assignments.

    The daily plan is persisted before any file is written. A restarted run reuses that plan and
    writes only the unfinished mailings, so its own files cannot suppress its leads even if the
    dialer has since loaded them. `replan` builds a new plan from the current inputs instead.
    Each mailing's files and row counts are reported under <output_dir>/reports/<as_of>/files.
    """
    report_dir = f"{output_dir}/reports/{as_of}"
    plans_root = Folder(tables.spark, f"{output_dir}/.plans/{as_of}")
    run_dir = plans_root / str(
        max(map(int, plans_root.names()), default=0) + int(replan)
    )
    plan_dir = run_dir / "leads"
    if plan_dir.exists():
        log.warning(
            "keeping to the plan already made for %s; replan to use newer inputs", as_of
        )
        planned_leads = tables.spark.read.parquet(plan_dir.uri)
    else:
        planned_leads = publish(
            plan_mailings(tables, mailings, as_of, call_limit, report_dir), plan_dir.uri
        )

    def write_if_pending(mailing: Mailing) -> None:
        success_marker = run_dir / f"finished-{mailing.name}"
        if not success_marker.exists():
            dialer_df = _to_dialer_layout(
                planned_leads.filter(col("mailing") == mailing.name), mailing
            )
            manifest = _write_files(dialer_df, mailing, as_of, output_dir)
            publish(manifest, f"{report_dir}/files/mailing={mailing.name}")
            success_marker.create()

    run_concurrently(
        tables.spark, (partial(write_if_pending, mailing) for mailing in mailings)
    )
    return planned_leads.select(
        "phone", "sheet", "row_id", "email", "file_name", "position"
    )
