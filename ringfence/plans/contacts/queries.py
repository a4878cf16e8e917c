"""Named queries for contact profiles and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from ringfence.plans.contacts import identity, linkage, profiles
from ringfence.sources.tables import Tables


def phone_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw phone with every normalized format the jobs use and an `is_mobile` flag."""
    return profiles.phone_forms(Tables(spark, data_dir))


def contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per phone from lead sheets, applications, calls, chats and orders."""
    return profiles.contact_profile(Tables(spark, data_dir))


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster leads, applicants and buyers that are transitively linked by phone or email."""
    return identity.identity_clusters(Tables(spark, data_dir))


def near_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of lead emails at edit distance 1, which exact deduplication misses."""
    return identity.near_duplicate_emails(Tables(spark, data_dir).leads)


def match_leads_to_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match leads to buyers with different contact details, using tax ID, name and address."""
    return linkage.match_leads_to_buyers(Tables(spark, data_dir))
