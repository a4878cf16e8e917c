"""Column layouts of the files imported by the dialer and the messaging tool.

Each maps an output field to a SQL expression. The dialer's field names are fixed, so several hold
data unrelated to their name.
"""

from ringfence.rules.sheets import ACTIVE, CART, LAPSED

# The 25 fields of a sales mailing, in file order.
DIALER_FIELDS = (
    "Id_do_cliente_",
    "Nome",
    "CPF",
    "E_mail",
    "Fone_1",
    "Fone_2",
    "Fone_3",
    "Fone_4",
    "ORIGEM",
    "ORIGEM_DO_LEAD2",
    "PROFISSAO",
    "ESPECIALIDADE",
    "LEAD_SCORING",
    "PRODUTO",
    "A_LTIMO_REGISTRO",
    "LOGRADOURO",
    "BAIRRO",
    "CIDADE",
    "UF",
    "CEP",
    "DATA_NASCIMENTO",
    "DADOS_DO_PAGAMENTO",
    "MOTIVO_DE_CANCELAMENTO",
    "DATA_IMPORTA__O",
    "URL_2",
)

# Field mappings per sheet, evaluated on its standardised leads. Unmapped fields are left empty.
_COMMON_DIALER_SOURCES = {
    "Nome": "name",
    "E_mail": "email",
    "Fone_1": "phone",
    "PRODUTO": "program",
    "DATA_IMPORTA__O": "run_date",
}
DIALER_SOURCES = {
    LAPSED: {
        **_COMMON_DIALER_SOURCES,
        "Id_do_cliente_": "client_id",
        "CPF": "cpf",
        "Fone_2": "phone_2",
        "ORIGEM": "type",
        "ORIGEM_DO_LEAD2": "concat(type, ' ', program)",
        "PROFISSAO": "area",
        "A_LTIMO_REGISTRO": "cancellation_date",
        "LOGRADOURO": "address",
        "CIDADE": "city",
        "UF": "state",
        "MOTIVO_DE_CANCELAMENTO": "kind",
    },
    ACTIVE: {
        **_COMMON_DIALER_SOURCES,
        "Id_do_cliente_": "program",
        "CPF": "cpf",
        "Fone_2": "phone_alt",
        "ORIGEM": "'BASE ATIVA'",
        "ORIGEM_DO_LEAD2": "concat('BASE ATIVA ', program)",
        "PROFISSAO": "area",
        "ESPECIALIDADE": "expertise",
        "LOGRADOURO": "address",
        "CIDADE": "city",
        "DATA_NASCIMENTO": "birth_date",
        "DADOS_DO_PAGAMENTO": "payment_type",
        "MOTIVO_DE_CANCELAMENTO": "invoice_type",
        "URL_2": "end_date",
    },
    CART: {
        **_COMMON_DIALER_SOURCES,
        "Id_do_cliente_": "requestid",
        "ORIGEM": "'Carrinho Abandonado'",
        "ORIGEM_DO_LEAD2": "program",
        "A_LTIMO_REGISTRO": "data",
        "URL_2": "concat(phone, ';', name, ';', produtos)",
    },
}

# The 15 fields of an enrollment dialer file, in file order, mapped from the enrollment base.
ENROLLMENT_SOURCES = {
    "IES": "ies",
    "COD_CANDIDATO": "cod_candidato",
    "NOME_CANDIDATO": "nome",
    "EMAIL_CANDIDATO": "email",
    "CONTACT_ID": "contact_id",
    "CPF_INSCRITO": "cpf",
    "CELULAR": "celular",
    "DATA_INSCRICAO": "data_inscricao",
    "POLO": "polo",
    "Curso_Escolhido": "curso",
    "TIPO_INGRESSO": "tipo_ingresso",
    "ANO_MAIOR_NOTA": "status",
    "MAIOR_NOTA": "data_do_lead",
    "DESCONTO": "data_da_tabulacao",
    "FAIXA_DESCONTO": "last_tab",
}
ENROLLMENT_FIELDS = tuple(ENROLLMENT_SOURCES)

MESSAGE_FIELDS = ("celular", "nome")
