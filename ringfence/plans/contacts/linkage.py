"""Record linkage to find leads who have already purchased under different contact details.

Each match rule gives a record one blocking key, built from the fields that must be equal. In small
blocks, leads and buyers are compared pairwise. Hot keys, such as a common name or a large building,
are expanded into finer join keys that two records share if and only if they match, and buyers are
deduplicated on those keys. This bounds the work per record without dropping any candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    coalesce,
    col,
    explode,
    get,
    length,
    levenshtein,
    lit,
    lpad,
    nullif,
    overlay,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from ringfence.functions import phones
from ringfence.functions.text import contact_key, fold_accents, normalize_email
from ringfence.operators.joins import join_lookup
from ringfence.operators.ranking import first_per_key
from ringfence.operators.similarity import wildcard_hash
from ringfence.plans.leads.cleaning import standardize
from ringfence.plans.sales.orders import filter_production_orders
from ringfence.rules.sales import TEST_BUYER
from ringfence.sources.tables import Tables
from ringfence.storage import materialize, repartition_by_key

# Match rules, strongest first, and the fields that must be equal. A tax ID alone is not enough,
# because it may be borrowed from a relative or mistyped.
EXACT_MATCH_RULES = {
    "tax_id_and_name": ("tax_id", "first_name", "last_name"),
    "tax_id_and_first_name": ("tax_id", "first_name"),
    "tax_id_last_name_and_address": ("tax_id", "last_name", "street", "house"),
    "name_and_address": ("first_name", "last_name", "street", "house"),
    "name_and_mailbox": ("first_name", "last_name", "mailbox"),
}
# These rules allow one edit in the first field; the remaining fields must be equal.
FUZZY_MATCH_RULES = {
    "tax_id_and_similar_name": ("name", "tax_id"),
    "similar_name_and_address": ("name", "street", "house"),
    "name_and_similar_address": ("street", "name", "house"),
}
MATCH_RULES = (*EXACT_MATCH_RULES, *FUZZY_MATCH_RULES)
# A key is hot if more buyers than this share it. This affects performance only, never the result.
HOT_KEY_THRESHOLD = 100

# Street types, which are often abbreviated or omitted.
_STREET_TYPE_PATTERN = r"^\W*(?:RUA|R|AVENIDA|AV|TRAVESSA|TRAV|TV|ALAMEDA|AL)\b"
# Capture the street and house number. Use the first number after a comma, falling back to the first
# that neither starts the street name nor is the day in a name such as "15 de Novembro".
_NUMBER_PREFIX_PATTERN = r"(?:N(?:O|UM|UMERO)?\W*+)?"
_ADDRESS_PATTERNS = (
    rf"^([^,]++),\W*+{_NUMBER_PREFIX_PATTERN}(\d+)",
    rf"(?s)^(\W*+\w.*?)(?<=\w)\W++{_NUMBER_PREFIX_PATTERN}(\d++)(?!O? DE\b)",
)
# Shorter names are not fuzzy matched: "Rua A" and "Rua B" are one edit apart but different streets.
_MIN_FUZZY_MATCH_LETTERS = 5


def _regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def _normalize_match_fields(
    df: DataFrame, id_column: str, name_column: str, city_column: str
) -> DataFrame:
    """Return the ID and the match rule fields, with case, accents and punctuation normalized."""
    normalized = df.select(
        col(id_column).alias("id"),
        translate(fold_accents(name_column), "'-", "").alias("name"),
        regexp_replace(fold_accents("address"), _STREET_TYPE_PATTERN, "").alias(
            "address"
        ),
        regexp_replace(fold_accents(city_column), "[^A-Z]+", "").alias("city"),
        phones.extract_digits("cpf").alias("cpf"),
        normalize_email("email").alias("email"),
    )
    # Restore leading zeros dropped by spreadsheets. A tax ID of one repeated digit is a placeholder.
    tax_id = lpad(
        _regexp_extract_or_null(col("cpf"), r"^((?!(\d)\2*$)\d{9,11})$"), 11, "0"
    )
    street, house_number = (
        coalesce(
            *(
                _regexp_extract_or_null(col("address"), pattern, group)
                for pattern in _ADDRESS_PATTERNS
            )
        )
        for group in (1, 2)
    )
    match_fields = normalized.select(
        "id",
        tax_id.alias("tax_id"),
        _regexp_extract_or_null(col("name"), "([A-Z]+)").alias("first_name"),
        _regexp_extract_or_null(col("name"), "[A-Z][^A-Z]++([A-Z]++)[^A-Z]*+$").alias(
            "last_name"
        ),
        regexp_replace(street, r"\W+", "").alias("street"),
        contact_key(house_number, nullif("city", lit(""))).alias("house"),
        # People with the same name often pick the same email local part, so require a digit in it.
        _regexp_extract_or_null(col("email"), r"^([^@\d]*+\d[^@]*+)@").alias("mailbox"),
    )
    # Add the street name's digits to the house key so that they must match exactly, even in fuzzy rules.
    house_key = contact_key(phones.extract_digits("street"), "house")
    return match_fields.withColumns(
        {"name": contact_key("first_name", "last_name"), "house": house_key}
    )


def _build_blocking_keys(match_fields: DataFrame) -> DataFrame:
    """Return one row per record and rule, with the blocking `key` and the `text` to fuzzy match."""

    def build_entry(exact_fields: Sequence[str], fuzzy_text: Column) -> Column:
        return struct(contact_key(*exact_fields).alias("key"), fuzzy_text.alias("text"))

    entries = [
        build_entry(exact_fields, lit(""))
        for exact_fields in EXACT_MATCH_RULES.values()
    ]
    entries += [
        build_entry(
            exact_fields,
            when(length(fuzzy_field) >= _MIN_FUZZY_MATCH_LETTERS, col(fuzzy_field)),
        )
        for fuzzy_field, *exact_fields in FUZZY_MATCH_RULES.values()
    ]
    return (
        match_fields.select(
            "id", "tax_id", posexplode(array(*entries)).alias("evidence", "entry")
        )
        .select("id", "tax_id", "evidence", "entry.*")
        .dropna(subset=["key", "text"])
    )


def _tax_id_compatibility_tags(tax_id: Column, side: str, other_side: str) -> Column:
    """Build tags that overlap between the two sides if and only if their tax IDs do not conflict.

    Tax IDs conflict when they differ in both halves, which a single typo cannot explain.
    """
    masked_ids = array(
        *(overlay(tax_id, lit("------"), mask_start) for mask_start in (1, 6))
    )
    tags = when(tax_id.isNull(), lit([f"{side} has none"])).otherwise(masked_ids)
    return array_append(tags, f"{other_side} has none")


def _match_pairwise(lead_keys: DataFrame, buyer_keys: DataFrame) -> DataFrame:
    """Find matches by comparing each lead with every buyer that shares its blocking key."""
    column_mapping = {"id": "clienteid", "tax_id": "buyer_tax_id", "text": "buyer_text"}
    accounts = buyer_keys.withColumnsRenamed(column_mapping)
    lead_tags = _tax_id_compatibility_tags(col("tax_id"), "lead", "buyer")
    return (
        _join_without_broadcast(lead_keys, accounts, ["evidence", "key"])
        .filter(levenshtein("text", "buyer_text", 1) >= 0)
        .filter(
            arrays_overlap(
                lead_tags,
                _tax_id_compatibility_tags(col("buyer_tax_id"), "buyer", "lead"),
            )
        )
        .select("id", "evidence", "clienteid")
    )


def _match_hot_keys(lead_keys: DataFrame, buyer_keys: DataFrame) -> DataFrame:
    """Join on tax ID tags and one-character wildcard hashes, keeping the oldest buyer per join key."""
    text = col("text")
    wildcard_position = col("gap")
    is_complete = col("is_complete")
    num_positions = length(text) + (~is_complete).cast("int")
    join_keys = ["evidence", "key", "typo", "tag"]

    def expand_keys(keys: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            keys.withColumn("is_complete", explode(lit([True, False])))
            .filter(num_positions > 0)
            .withColumn("gap", explode(sequence(lit(1), num_positions)))
            .withColumn("typo", wildcard_hash(text, wildcard_position, is_complete))
            .withColumn(
                "tag",
                explode(_tax_id_compatibility_tags(col("tax_id"), side, other_side)),
            )
        )

    grouped_buyers = expand_keys(buyer_keys, "buyer", "lead").groupBy(*join_keys)
    accounts = grouped_buyers.agg(F.min("id").alias("clienteid"))
    matches = _join_without_broadcast(
        expand_keys(lead_keys, "lead", "buyer"), accounts, join_keys
    )
    return matches.select("id", "evidence", "clienteid")


def _join_without_broadcast(
    lead_keys: DataFrame, accounts: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Force a sort-merge join, because Spark's size estimates ignore that a record has many keys."""
    return join_lookup(lead_keys, accounts.hint("merge"), join_keys, "inner")


def _select_best_matches(
    lead_keys: DataFrame, buyer_keys: DataFrame, hot_key_threshold: int
) -> DataFrame:
    """Return each lead's strongest matching rule and the oldest buyer account that satisfies it."""
    block_id = xxhash64("evidence", "key")
    leads, buyers = (
        keys.withColumn("block", block_id) for keys in (lead_keys, buyer_keys)
    )
    hot_blocks = materialize(
        buyers.groupBy("block").count().filter(col("count") > hot_key_threshold)
    )

    matches = _match_pairwise(
        leads, join_lookup(buyers, hot_blocks, ["block"], "left_anti")
    )
    if not hot_blocks.isEmpty():
        hot_key_dfs = (
            join_lookup(df, hot_blocks, ["block"], "left_semi")
            for df in (leads, buyers)
        )
        matches = matches.unionByName(_match_hot_keys(*hot_key_dfs))
    oldest_accounts = matches.groupBy("id", "evidence").agg(
        F.min("clienteid").alias("clienteid")
    )
    return first_per_key(oldest_accounts, ["id"], ["evidence"])


def match_leads_to_buyers(
    tables: Tables, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Match leads to buyers when no buyer has both the lead's phone and email.

    Standard suppression requires both to match, so it misses these leads. Returns one row per matched
    lead, with the buyer, the match rule, and flags for whether the phone or the email is the same.
    """
    tables.require("leads", "buyers", "purchases")
    last_orders = (
        filter_production_orders(tables.purchases)
        .groupBy("clienteid")
        .agg(F.max("datahora").alias("last_order_at"))
    )
    buyers = (
        tables.buyers.filter(~TEST_BUYER("nome"))
        .join(last_orders, "clienteid")
        .withColumns(
            {"phone": phones.canonical("celular"), "email": normalize_email("email")}
        )
    )
    leads = standardize(tables.leads).withColumns(
        {"phone": phones.canonical("phone"), "email": normalize_email("email")}
    )
    buyer_contacts = buyers.select("phone", "email").distinct()
    unmatched_leads = repartition_by_key(
        join_lookup(leads, buyer_contacts, ["phone", "email"], "left_anti"), "row_id"
    )

    lead_fields = materialize(
        _normalize_match_fields(unmatched_leads, "row_id", "name", "city")
    )
    buyer_fields = materialize(
        _normalize_match_fields(buyers, "clienteid", "nome", "cidade")
    )
    matches = _select_best_matches(
        _build_blocking_keys(lead_fields),
        _build_blocking_keys(buyer_fields),
        hot_key_threshold,
    )

    accounts = buyers.select(
        "clienteid", struct("phone", "email", "last_order_at").alias("buyer")
    )
    matched_leads = matches.withColumnRenamed("id", "row_id").join(leads, "row_id")
    return join_lookup(matched_leads, accounts, ["clienteid"], "inner").select(
        "row_id",
        "sheet",
        "phone",
        "email",
        "clienteid",
        get(lit(list(MATCH_RULES)), col("evidence")).alias("evidence"),
        (col("phone") == col("buyer.phone")).eqNullSafe(True).alias("same_phone"),
        (col("email") == col("buyer.email")).eqNullSafe(True).alias("same_email"),
        "buyer.last_order_at",
    )
