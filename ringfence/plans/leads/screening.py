"""Stricter lead screening for lists other than dialer mailings.

Unlike a mailing, screening enforces call and chat cooldowns, matches recent buyers on phone alone,
deduplicates by email and phone, and rejects phones entered with a country code.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit, when

from ringfence.concurrency import run_concurrently
from ringfence.functions import phones
from ringfence.functions.text import contact_key, normalize_email
from ringfence.operators.columns import union_by_name
from ringfence.operators.filters import (
    Segment,
    filter_mobile,
    filter_non_blank_contacts,
)
from ringfence.operators.joins import exclude_listed_rows
from ringfence.operators.ranking import first_per_key
from ringfence.plans.history.status import contact_cooldowns
from ringfence.plans.leads.cleaning import deduplicate_by_copy, standardize
from ringfence.plans.leads.suppression import INPUT_TABLES, build_suppression_lists
from ringfence.rules.scopes import CALL_LIMIT
from ringfence.rules.sheets import ACTIVE, ALL_SHEETS, CART, LAPSED, Sheet
from ringfence.sinks.datasets import publish_datasets
from ringfence.sources.tables import Tables
from ringfence.storage import materialize

COLUMNS = ("sheet", "email", "phone", "row_id", "copy", "area", "type", "program")

# Opt-outs are omitted because they are already covered by a cooldown that never expires.
_SCREENING_REASONS = (
    "blacklisted",
    "in_flight",
    "call_score",
    "chat_score",
    "over_called",
    "recent_buyer",
)


@dataclass(frozen=True)
class Selection:
    """A filter that selects leads by sheet and segment."""

    sheets: Sequence[Sheet] = ALL_SHEETS
    segment: Segment = Segment()

    def condition(self) -> Column:
        return (
            col("sheet").isin([s.name for s in self.sheets]) & self.segment.condition()
        )


STANDARD_LISTS = {
    "fisioterapia_inativa": Selection([LAPSED], Segment("Fisioterapia", "Inativa")),
    "clinica_perdida": Selection(
        [LAPSED], Segment(["Medicina", "Enfermagem"], ["Inativo", "Cancelado"])
    ),
    "programas_ativa": Selection([ACTIVE], Segment(program_pattern="proenf|profisio")),
    "carrinho": Selection([CART]),
}


def _screen_selections(
    tables: Tables,
    selections: Mapping[str, Selection],
    as_of: date,
    call_limit: int,
    report_dir: str | None,
) -> DataFrame:
    """Screen all selections in one plan, so the history is read once; adds `list_name`."""
    sheets = list(
        dict.fromkeys(s for selection in selections.values() for s in selection.sheets)
    )
    standardized = standardize(tables.require("leads", *INPUT_TABLES).leads, sheets)

    suppression_lists, cooldowns = run_concurrently(
        tables.spark,
        [
            lambda: build_suppression_lists(tables, as_of, call_limit, report_dir),
            lambda: contact_cooldowns(tables.calls, tables.chat_tickets, as_of),
        ],
    )
    exclusions = {
        reason: suppression_lists[reason].select("phone")
        for reason in _SCREENING_REASONS
    }
    exclusions["cooling_down"] = cooldowns.filter(~col("may_contact")).select("phone")

    contacts = deduplicate_by_copy(standardized).withColumns(
        {"email": normalize_email("email"), "phone": phones.extract_digits("phone")}
    )
    matching_lists = array(
        *(when(s.condition(), name) for name, s in selections.items())
    )
    candidates = (
        filter_mobile(filter_non_blank_contacts(contacts, ["email"]))
        .withColumn("list_name", explode(matching_lists))
        .dropna(subset="list_name")
    )
    deduplicated = first_per_key(
        candidates, ["list_name", "sheet", "email", "phone"], ["row_id"]
    )
    screened = exclude_listed_rows(deduplicated, exclusions).withColumn(
        "copy", contact_key("email", "phone")
    )
    return screened.select("list_name", *COLUMNS)


def screen_leads(
    tables: Tables,
    as_of: date,
    selection: Selection = Selection(),
    call_limit: int = CALL_LIMIT,
    report_dir: str | None = None,
) -> DataFrame:
    """Return the selected leads that are neither suppressed nor in a cooldown."""
    return _screen_selections(
        tables, {"selected": selection}, as_of, call_limit, report_dir
    ).drop("list_name")


def export_screened_lists(
    tables: Tables,
    as_of: date,
    output_dir: str,
    selections: Mapping[str, Selection] = STANDARD_LISTS,
    call_limit: int = CALL_LIMIT,
) -> DataFrame:
    """Write each screened selection as a named dataset and return summary statistics."""
    screened = materialize(
        _screen_selections(
            tables, selections, as_of, call_limit, f"{output_dir}/reports"
        )
    )
    datasets = {
        name: screened.filter(col("list_name") == name).select(*COLUMNS)
        for name in selections
    }
    return union_by_name(
        published.agg(
            lit(name).alias("list_name"),
            count("*").alias("row_count"),
            count_distinct("phone").alias("phone_count"),
            F.min("copy").alias("first_copy"),
            F.max("copy").alias("last_copy"),
        )
        for name, published in publish_datasets(
            tables.spark, datasets, output_dir
        ).items()
    )
