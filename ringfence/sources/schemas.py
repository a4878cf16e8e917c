"""Schemas for the input tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID_TYPE = LongType()
_INT_TYPE = IntegerType()
_DATE_TYPE = DateType()
_TIMESTAMP_TYPE = TimestampNTZType()
_MONEY_TYPE = DecimalType(18, 2)


def _schema(names: str, **dtypes: DataType) -> StructType:
    """Build a schema from space-separated column names, in order. Types default to string."""
    return StructType(
        [StructField(n, dtypes.get(n, StringType())) for n in names.split()]
    )


SCHEMAS = {
    # One row per dial attempt. Rows with the same call_id are duplicates.
    "calls": _schema(
        "call_id phone_number customer_id campaign_id campaign tablename call_type disposition_id "
        "disposition_nivel_1 start_agent_date end_agent_date wrap_duration",
        call_id=_ID_TYPE,
        campaign_id=_INT_TYPE,
        disposition_id=_INT_TYPE,
        start_agent_date=_TIMESTAMP_TYPE,
        end_agent_date=_TIMESTAMP_TYPE,
        wrap_duration=_INT_TYPE,
    ),
    # One row per handled chat and its ticket. Rows with the same ticket_id are duplicates.
    "chat_tickets": _schema(
        "ticket_id account_id contact_id phonenumber_clean ticket_router template tag "
        "started_date closed_date",
        ticket_id=_ID_TYPE,
        started_date=_TIMESTAMP_TYPE,
        closed_date=_TIMESTAMP_TYPE,
    ),
    # One row per recorded state of an enrollment application.
    "applicants": _schema(
        "row_id sk_product subscription_id name email contact_id cpf phone registration_at campus "
        "last_course_name ingress_mode is_high_school_graduate subscription_status person_stage "
        "last_activity_at last_ticket_interaction_at hsm_count last_ticket_tag",
        row_id=_ID_TYPE,
        registration_at=_TIMESTAMP_TYPE,
        is_high_school_graduate=BooleanType(),
        last_activity_at=_TIMESTAMP_TYPE,
        last_ticket_interaction_at=_TIMESTAMP_TYPE,
        hsm_count=_INT_TYPE,
    ),
    # One row per spreadsheet row. Other columns depend on the sheet: see ringfence.rules.sheets.
    "leads": _schema("row_id sheet", row_id=_ID_TYPE),
    # One row per blacklisted phone number.
    "blacklist": _schema("row_id telefone", row_id=_ID_TYPE),
    # One row per file on the shared drive.
    "mailing_files": _schema(
        "path modified_at content", modified_at=_TIMESTAMP_TYPE, content=BinaryType()
    ),
    # One row per customer account.
    "buyers": _schema(
        "clienteid nome email celular cidade uf cpf address ddd phone phone_alt",
        clienteid=_ID_TYPE,
    ),
    # One row per order.
    "purchases": _schema(
        "compraid clienteid requestid ambiente datahora valortotal codvendedor formapagamento",
        compraid=_ID_TYPE,
        clienteid=_ID_TYPE,
        requestid=_ID_TYPE,
        datahora=_TIMESTAMP_TYPE,
        valortotal=_MONEY_TYPE,
    ),
    # One row per order line.
    "purchase_items": _schema(
        "item_id compraid produtoid valor",
        item_id=_ID_TYPE,
        compraid=_ID_TYPE,
        produtoid=_ID_TYPE,
        valor=_MONEY_TYPE,
    ),
    # One row per program edition.
    "products": _schema(
        "produtoid nomeresumido tipoproduto area codigo_produto programa_produto",
        produtoid=_ID_TYPE,
    ),
    # One row per annual subscription cycle. This table has no primary key.
    "subscriptions": _schema(
        "order_id user_id user_name program expertise area invoice_type payment_type start_date "
        "end_date user_birth_date user_age",
        order_id=_ID_TYPE,
        user_id=_ID_TYPE,
        start_date=_DATE_TYPE,
        end_date=_DATE_TYPE,
        user_birth_date=_DATE_TYPE,
        user_age=_INT_TYPE,
    ),
    # One row per billed installment. Rows with the same payment_id are duplicates.
    "payments": _schema(
        "payment_id cliente cod_produto tipo_produto valor_total data_emissao data_vencto "
        "data_baixa",
        payment_id=_ID_TYPE,
        cliente=_ID_TYPE,
        valor_total=_MONEY_TYPE,
        data_emissao=_DATE_TYPE,
        data_vencto=_DATE_TYPE,
        data_baixa=_DATE_TYPE,
    ),
}
