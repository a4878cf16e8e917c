"""Named queries for enrollment. Queries that export files write to a new scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringfence.plans.enrollment import base, campaign, funnel
from ringfence.rules.scopes import RUN_DATE
from ringfence.sources.tables import Tables
from ringfence.storage import materialize, new_scratch_path


def recode_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each applicant's raw codes to institution, admission mode, status and contact labels."""
    return base.recode(Tables(spark, data_dir).applicants).select(
        "row_id", *base.RECODED_COLUMNS
    )


def applicant_call_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return last month's call count and latest disposition per phone, across all campaigns."""
    return base.summarize_calls(Tables(spark, data_dir).calls, as_of)


def enrollment_base(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return contactable applicants, recoded and joined with last month's call summary."""
    tables = Tables(spark, data_dir)
    return base.enrollment_base(tables.applicants, tables.calls, as_of)


def contact_cap_report(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Count the applicants within each contact cap, for review before a campaign is sent."""
    return base.contact_cap_report(enrollment_base(spark, data_dir, as_of=as_of))


def enrollment_dialer_lists(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Export one dialer file per institution and status, routed to the institution's campaign."""
    applicants = materialize(enrollment_base(spark, data_dir, as_of=as_of))
    return campaign.export_dialer_lists(
        applicants, as_of, new_scratch_path(spark, "dialer")
    ).rows


def enrollment_message_lists(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Export up to four message files per institution, containing phones and first names."""
    applicants = materialize(enrollment_base(spark, data_dir, as_of=as_of))
    return campaign.export_message_lists(
        applicants, as_of, new_scratch_path(spark, "messages")
    ).rows


def refresh_enrollment(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Run the full campaign export and return the manifest of dialer and message files."""
    applicants = enrollment_base(spark, data_dir, as_of=as_of)
    return campaign.refresh_enrollment(
        applicants, as_of, new_scratch_path(spark, "enrollment")
    )


def applicant_first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timing of each applicant's first call and first answered call after registration."""
    tables = Tables(spark, data_dir)
    return funnel.get_first_contact(tables.applicants, tables.calls)


def enrollment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dialed, reached and enrolled applications per institution and month."""
    tables = Tables(spark, data_dir)
    return funnel.enrollment_funnel(tables.applicants, tables.calls)
