"""Standardize lead sheets to a common schema, then clean and deduplicate them by phone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    min_by,
    struct,
    when,
)

from ringfence.functions import phones
from ringfence.functions.text import contact_key, fold_accents, normalize_email
from ringfence.operators.columns import normalize_headers, require_columns
from ringfence.operators.filters import filter_mobile, filter_non_blank_contacts
from ringfence.operators.ranking import first_per_key
from ringfence.operators.running import with_row_number
from ringfence.rules.areas import CART_AREA
from ringfence.rules.sheets import ALL_SHEETS, CART, COMMON_COLUMNS, Sheet
from ringfence.storage import materialize

CLEANING_STEPS = ("repeated_copy", "no_email", "not_mobile", "repeated_phone")


def lead_sort_order() -> list[Column]:
    """Return the sort keys used to resolve duplicates and order leads within a file."""
    return [col("copy").isNull(), col("copy"), col("row_id")]


def raw_phone() -> Column:
    """Coalesce the sheet-specific phone columns of a raw lead."""
    return coalesce(*(sheet.source_of("phone") for sheet in ALL_SHEETS))


def _infer_area(standardized: DataFrame, sheet_names: Sequence[str]) -> DataFrame:
    """Infer `area` for the given sheets from the normalized program name, added as `folded`."""
    should_infer = col("sheet").isin(*sheet_names)
    area = when(should_infer, CART_AREA("folded")).otherwise(col("area"))
    normalized = standardized.withColumn(
        "folded", fold_accents(when(should_infer, col("program")))
    )
    return normalized.withColumn("area", area)


def classify_cart_area(leads: DataFrame) -> DataFrame:
    """Normalize case and accents in each abandoned cart's program and infer its area."""
    carts = leads.filter(col("sheet") == CART.name)
    normalized = carts.select(
        "row_id", fold_accents(CART.source_of("program")).alias("folded")
    )
    return normalized.withColumn("area", CART_AREA("folded"))


def standardize(leads: DataFrame, sheets: Sequence[Sheet] = ALL_SHEETS) -> DataFrame:
    """Map leads from the given sheets to the common schema; other columns pass through.

    Column matching ignores case and surrounding spaces. A missing column raises an error.
    """
    leads = normalize_headers(leads)
    for sheet in sheets:
        source_columns = filter(None, map(sheet.source_of, COMMON_COLUMNS))
        require_columns(
            leads, ["row_id", "sheet", *source_columns], f"sheet {sheet.name}"
        )

    def coalesce_sources(target_col: str) -> Column:
        values = (
            when(col("sheet") == sheet.name, col(source_col))
            for sheet in sheets
            if (source_col := sheet.source_of(target_col))
        )
        return coalesce(*values, lit(None).cast("string"))

    standardized = leads.filter(
        col("sheet").isin([sheet.name for sheet in sheets])
    ).withColumns({name: coalesce_sources(name) for name in COMMON_COLUMNS})
    sheets_without_area = [sheet.name for sheet in sheets if sheet.infers_area]
    return (
        _infer_area(standardized, sheets_without_area).drop("folded")
        if sheets_without_area
        else standardized
    )


def _copy_dedup_keys() -> list[Column | str]:
    return ["sheet", "copy", when(col("copy").isNull(), col("row_id"))]


def deduplicate_by_copy(leads: DataFrame) -> DataFrame:
    """Keep the first lead per sheet and raw `copy` key. Leads with a null key are all kept."""
    return first_per_key(leads, _copy_dedup_keys(), ["row_id"])


def normalize_contacts(leads: DataFrame) -> DataFrame:
    return leads.withColumns(
        {"email": normalize_email("email"), "phone": phones.canonical("phone")}
    )


def clean_leads(standardized: DataFrame) -> DataFrame:
    """Normalize contacts, require an email and a mobile phone, and deduplicate by sheet and phone."""
    contacts = normalize_contacts(deduplicate_by_copy(standardized))
    valid_contacts = filter_mobile(filter_non_blank_contacts(contacts, ["email"]))
    return first_per_key(valid_contacts, ["sheet", "phone"], lead_sort_order())


def compute_cleaning_counts(standardized: DataFrame) -> DataFrame:
    """Compute per-step row counts for each sheet, phone and email `clean_leads` keeps, in one pass.

    `raw` counts the source leads, and each CLEANING_STEPS column those remaining after that step.
    An extra row per sheet, with a null phone, aggregates the leads that never reach the last step.
    """
    deduplicated = standardized.groupBy(*_copy_dedup_keys()).agg(
        count("*").alias("raw"),
        F.min(struct("row_id", "email", "phone")).alias("first"),
    )
    has_email = col("email") != ""
    is_valid_contact = has_email & phones.is_mobile("phone")
    return (
        normalize_contacts(deduplicated.select("sheet", "copy", "raw", "first.*"))
        .withColumn("phone", when(is_valid_contact, col("phone")))
        .groupBy("sheet", "phone")
        .agg(
            min_by("email", struct(*lead_sort_order())).alias("email"),
            F.sum("raw").alias("raw"),
            count("*").alias("repeated_copy"),
            count_if(has_email).alias("no_email"),
            count("phone").alias("not_mobile"),
            least(count("phone"), lit(1)).alias("repeated_phone"),
        )
    )


def clean_contacts(leads: DataFrame) -> DataFrame:
    """Return cleaned contacts with their contact key and position within the sheet."""
    cleaned = clean_leads(standardize(leads)).select(
        "sheet", "phone", "row_id", "email", "copy"
    )
    key = contact_key("email", "phone").alias("contact_key")
    numbered = with_row_number(materialize(cleaned), ["sheet"], lead_sort_order())
    return numbered.select("sheet", "phone", "row_id", "email", key, "position")
