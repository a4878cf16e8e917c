"""Generate an adversarial copy of the sample tables with synthetic skew, nulls and duplicates.

Only the invariants that jobs may rely on are preserved: ids are never null, and rows with the
same id are exact duplicates.
"""

from pathlib import Path

import duckdb

from ringfence.sources.schemas import SCHEMAS

HOT_PHONE = "'+55 (11) 98888-7777'"
HOT_EMAIL = "' Shared@Example.com'"
HOT_BUYER = "(SELECT min(clienteid) + 1 FROM buyers)"

# SQL expressions that introduce skew by replacing about a third of each column's values.
HOT_VALUES = {
    "calls": {
        "phone_number": HOT_PHONE,
        "start_agent_date": "date_trunc('day', start_agent_date)",
    },
    "chat_tickets": {
        "phonenumber_clean": "'5511988887777'",
        "contact_id": "'5511988887777@chat.example'",
        "started_date": "date_trunc('day', started_date)",
    },
    "applicants": {
        "phone": HOT_PHONE,
        "subscription_id": "'C1'",
        "registration_at": "date_trunc('day', registration_at)",
    },
    "leads": {"phone_1": HOT_PHONE, "email": HOT_EMAIL, "copy": "'#N/D'"},
    "buyers": {"celular": HOT_PHONE, "email": HOT_EMAIL},
    "purchases": {"clienteid": HOT_BUYER, "datahora": "date_trunc('day', datahora)"},
    "purchase_items": {"compraid": "(SELECT max(compraid) FROM purchases)"},
    "subscriptions": {"user_id": HOT_BUYER, "end_date": "last_day(end_date)"},
    "payments": {"cliente": HOT_BUYER},
}
NON_NULL_COLUMNS = {"sheet", "path", "modified_at", "content"}
TABLES_ALLOWING_DUPLICATES = {"calls", "chat_tickets", "subscriptions", "payments"}


def write_adversarial_copy(source: Path, target: Path) -> None:
    db = duckdb.connect()
    for table in SCHEMAS:
        db.read_parquet(str(source / f"{table}.parquet")).create_view(table)
    for table in SCHEMAS:
        key, *non_key_columns = db.table(table).columns
        select_exprs = [key]
        for name in non_key_columns:
            expr = f'"{name}"'
            hash_bucket = f"hash({key} || '{name}') % 60"
            if name in HOT_VALUES.get(table, {}):
                expr = f"if({hash_bucket} < 20, {HOT_VALUES[table][name]}, {expr})"
            if name not in NON_NULL_COLUMNS:
                expr = f"if({hash_bucket} >= 57, NULL, {expr})"
            select_exprs.append(f'{expr} AS "{name}"')
        num_copies = f"if(hash({key}) % 500 = 0, 40, if(hash({key}) % 9 = 0, 2, 1))"
        lateral_join = (
            f", range({num_copies})" if table in TABLES_ALLOWING_DUPLICATES else ""
        )
        rows = db.sql(
            f"SELECT {', '.join(select_exprs)} FROM {table}{lateral_join} ORDER BY hash({key})"
        )
        rows.write_parquet(str(target / f"{table}.parquet"))
