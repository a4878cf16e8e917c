"""Factories for small input tables. All names, phones and emails in the tests are synthetic."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from ringfence.rules.sheets import ALL_SHEETS
from ringfence.sources.schemas import SCHEMAS
from ringfence.sources.tables import Tables

NOON = datetime(2026, 5, 20, 12)
PHONE = "11900000001"

_SHEET_COLUMNS = dict.fromkeys(
    column for sheet in ALL_SHEETS for column in sheet.columns
)
_SCHEMAS = {
    **SCHEMAS,
    "leads": StructType(
        [*SCHEMAS["leads"], *(StructField(n, StringType()) for n in _SHEET_COLUMNS)]
    ),
}


def mobile(number: int) -> str:
    return f"119{number:08d}"


def time_from_noon(**offset) -> datetime:
    """Return a timestamp offset from `NOON`, which is twelve days before the run date."""
    return NOON + timedelta(**offset)


def frame(spark, schema: str, rows):
    """Create a DataFrame from tuples, using Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an input table from dicts. Omitted columns are null and ids auto-increment from 1."""
    schema = to_arrow_schema(_SCHEMAS[name])
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(
        [{schema.names[0]: n, **row} for n, row in enumerate(rows, 1)], schema
    )


def table(spark, name: str, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), _SCHEMAS[name])


def make_tables(spark, **rows_by_table) -> Tables:
    """Build all input tables, leaving unspecified tables empty."""
    return Tables(
        spark,
        **{name: table(spark, name, rows_by_table.get(name, [])) for name in SCHEMAS},
    )


def make_call(phone=PHONE, start=NOON, outcome="Busy", wrap=0, **overrides) -> dict:
    return {
        "phone_number": phone,
        "start_agent_date": start,
        "disposition_nivel_1": outcome,
        "wrap_duration": wrap,
        "campaign_id": 1605,
        **overrides,
    }


def make_ticket(phone=PHONE, start=NOON, tag="Em negociacao", **overrides) -> dict:
    return {
        "phonenumber_clean": f"55{phone}",
        "contact_id": f"55{phone}@chat.example",
        "started_date": start,
        "tag": tag,
        "account_id": "saudeativo@contas.example",
        "ticket_router": "saudeativo",
        **overrides,
    }


def make_lead(number: int, sheet="base_inativa", **overrides) -> dict:
    """Build a nursing lead eligible for dialing, with a phone and email unique to `number`."""
    phone_column = {
        "base_inativa": "phone_1",
        "base_ATIVA": "phone",
        "base_carrinho": "celular",
    }
    return {
        "sheet": sheet,
        phone_column[sheet]: mobile(number),
        "email": f"lead{number}@example.com",
        "area": "Enfermagem",
        "type": "Inativo",
        **overrides,
    }


def make_upload(name: str, content: bytes, folder="upload") -> dict:
    return {"path": f"{folder}/{name}", "modified_at": NOON, "content": content}
