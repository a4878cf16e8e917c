"""Cluster records that belong to the same person, so that one opt-out can apply to all of them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from ringfence.functions import phones
from ringfence.functions.text import normalize_email
from ringfence.operators.columns import union_by_name
from ringfence.operators.components import connected_components
from ringfence.operators.joins import join_lookup
from ringfence.operators.similarity import find_one_edit_pairs
from ringfence.plans.leads.cleaning import raw_phone
from ringfence.sources.tables import Tables
from ringfence.storage import materialize

# A phone with more emails than this, or an email with more phones, is treated as shared by many
# people and is not used to link records.
MAX_IDENTIFIER_DEGREE = 20


def _select_contact_records(
    df: DataFrame, source: str, id_column: str, phone: Column | str
) -> DataFrame:
    return df.withColumn("phone", phones.canonical(phone)).select(
        lit(source).alias("source"),
        col(id_column).alias("record_id"),
        when(phones.is_dialable("phone"), col("phone")).alias("phone"),
        when(col("email").contains("@"), normalize_email("email")).alias("email"),
    )


def identity_clusters(
    tables: Tables, max_degree: int = MAX_IDENTIFIER_DEGREE
) -> DataFrame:
    """Assign each lead, applicant and buyer to a cluster based on shared phones and emails.

    A cluster is identified by its minimum (source, record_id). Each phone and email is mapped to an
    anchor, the first record that contains it, and each record adds one edge between its two anchors.
    The anchors are usually equal, so the graph is much smaller than the input tables.
    """
    sources = [
        _select_contact_records(tables.applicants, "applicant", "row_id", "phone"),
        _select_contact_records(tables.buyers, "buyer", "clienteid", "celular"),
        _select_contact_records(tables.leads, "lead", "row_id", raw_phone()),
    ]
    surrogate_key = monotonically_increasing_id()
    records = materialize(union_by_name(sources).withColumn("serial", surrogate_key))
    phone_email_pairs = records.groupBy("phone", "email").agg(
        F.min("serial").alias("serial")
    )

    def get_anchors(
        key_column: str, linked_column: str, output_column: str
    ) -> DataFrame:
        anchor = when(count(linked_column) <= max_degree, F.min("serial"))
        return phone_email_pairs.groupBy(key_column).agg(anchor.alias(output_column))

    with_phone_anchor = join_lookup(
        records, get_anchors("phone", "email", "a"), ["phone"]
    )
    with_both_anchors = join_lookup(
        with_phone_anchor, get_anchors("email", "phone", "b"), ["email"]
    )
    edges = materialize(with_both_anchors.drop("phone", "email"))

    with_node = edges.withColumn("node", coalesce("a", "b", "serial"))
    clustered = join_lookup(
        with_node, materialize(connected_components(edges)), ["node"]
    ).select("source", "record_id", coalesce("component", "node").alias("cluster"))
    min_record = F.min(struct("source", "record_id"))
    clusters = clustered.groupBy("cluster").agg(
        min_record["source"].alias("cluster_source"),
        min_record["record_id"].alias("cluster_id"),
        count("*").alias("cluster_size"),
    )
    return join_lookup(clustered, clusters, ["cluster"], "inner").drop("cluster")


def near_duplicate_emails(leads: DataFrame) -> DataFrame:
    """Return all pairs of lead emails at edit distance 1, with the lead count for each email."""
    email_counts = (
        leads.filter(col("email").contains("@"))
        .groupBy(normalize_email("email").alias("email"))
        .agg(count("*").alias("rows"))
    )
    return find_one_edit_pairs(email_counts, "email")
