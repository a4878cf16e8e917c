"""Named queries on the lead sheets. Queries that write files use a new scratch directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ringfence.concurrency import run_concurrently
from ringfence.operators.aggregates import key_diagnostics
from ringfence.operators.columns import union_by_name
from ringfence.operators.filters import drop_empty_rows
from ringfence.plans.leads import cleaning, mailing, screening, splitting, suppression
from ringfence.rules.scopes import RUN_DATE
from ringfence.rules.sheets import COMMON_COLUMNS
from ringfence.sinks.csv_files import DIALECTS, Dialect, read_csv, write_csv
from ringfence.sources.tables import Tables
from ringfence.storage import new_scratch_path


def build_mailing_lapsed(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Build dialer files for callable lapsed nursing subscribers."""
    output_dir = new_scratch_path(spark, "mailing")
    return mailing.build_mailing(
        Tables(spark, data_dir), mailing.LAPSED_MAILING, as_of, output_dir
    )


def build_mailing_active(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Build dialer files for callable active subscribers, one series per area."""
    output_dir = new_scratch_path(spark, "mailing")
    return mailing.build_mailing(
        Tables(spark, data_dir), mailing.ACTIVE_MAILING, as_of, output_dir
    )


def build_mailing_cart(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Build dialer files for callable abandoned-cart leads, one series per inferred area."""
    output_dir = new_scratch_path(spark, "mailing")
    return mailing.build_mailing(
        Tables(spark, data_dir), mailing.CART_MAILING, as_of, output_dir
    )


def daily_mailing_run(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Build all three mailings in one restartable run, deduplicating phones across them."""
    return mailing.run_daily_mailings(
        Tables(spark, data_dir), as_of, new_scratch_path(spark, "mailings")
    )


def screen_leads(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return leads from all sheets that are neither suppressed nor in a cooldown."""
    report_dir = new_scratch_path(spark, "reports")
    return screening.screen_leads(Tables(spark, data_dir), as_of, report_dir=report_dir)


def export_screened_lists(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Screen the standard segments, write them as datasets and return summary statistics."""
    output_dir = new_scratch_path(spark, "screened")
    return screening.export_screened_lists(Tables(spark, data_dir), as_of, output_dir)


def lead_suppression_flags(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return cleaned leads with a flag for each of the eight suppression reasons."""
    return suppression.lead_suppression_flags(Tables(spark, data_dir), as_of)


def suppression_waterfall(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Count the leads dropped from each sheet at each cleaning and suppression step."""
    return suppression.suppression_waterfall(Tables(spark, data_dir), as_of)


def suppression_overlap(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Count the leads each suppression rule flags, and those suppressed by that rule alone."""
    return suppression.suppression_overlap(Tables(spark, data_dir), as_of)


def dialer_recall_list(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return rows to remove from the dialer's loaded files because they are no longer callable."""
    return suppression.dialer_recall_list(Tables(spark, data_dir), as_of)


def standardize_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the three sheets to a common schema and drop empty rows."""
    standardized = cleaning.standardize(Tables(spark, data_dir).leads)
    non_empty = drop_empty_rows(
        standardized, ["name", "email", "phone", "program", "copy"]
    )
    return non_empty.select("row_id", "sheet", *COMMON_COLUMNS)


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, normalize and deduplicate leads to one per sheet and mobile phone."""
    return cleaning.clean_contacts(Tables(spark, data_dir).leads)


def classify_cart_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each abandoned cart's professional area from its free-text program."""
    return cleaning.classify_cart_area(Tables(spark, data_dir).leads)


def lead_key_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and null, blank and duplicate contact keys per sheet."""
    return key_diagnostics(Tables(spark, data_dir).leads, "copy", by=["sheet"])


def split_dialer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each lead sheet, in order, into evenly sized dialer files targeting 400 rows."""
    return splitting.split_dialer_lists(
        Tables(spark, data_dir).leads, new_scratch_path(spark, "split")
    )


def split_message_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split applicant phones and names, in order, into ten message files."""
    applicants = Tables(spark, data_dir).applicants
    return splitting.split_message_list(applicants, new_scratch_path(spark, "split"))


def csv_dialect_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip lead contact columns through each CSV dialect to show what each tool receives."""
    leads = Tables(spark, data_dir).leads
    contacts = leads.select("row_id", "name", "cpf", "email", "phone_1", "address")
    output_dir = new_scratch_path(spark, "csv")

    def round_trip(dialect: Dialect) -> DataFrame:
        path = f"{output_dir}/{dialect.name}"
        write_csv(contacts, path, dialect)
        reloaded = read_csv(spark, path, dialect, contacts.schema)
        return reloaded.select(lit(dialect.name).alias("dialect"), "*")

    return union_by_name(
        run_concurrently(spark, (partial(round_trip, d) for d in DIALECTS))
    )
