-- uses: mailing_places
SELECT
    file_name, position, client_id AS "Id_do_cliente_", name AS "Nome", cpf AS "CPF", listed.email AS "E_mail",
    listed.phone AS "Fone_1", phone_2 AS "Fone_2", NULL::TEXT AS "Fone_3", NULL::TEXT AS "Fone_4", type AS "ORIGEM",
    type || ' ' || product AS "ORIGEM_DO_LEAD2", area AS "PROFISSAO", NULL::TEXT AS "ESPECIALIDADE",
    NULL::TEXT AS "LEAD_SCORING", product AS "PRODUTO", cancellation_date AS "A_LTIMO_REGISTRO", address AS "LOGRADOURO",
    NULL::TEXT AS "BAIRRO", city AS "CIDADE", state AS "UF", NULL::TEXT AS "CEP", NULL::TEXT AS "DATA_NASCIMENTO",
    NULL::TEXT AS "DADOS_DO_PAGAMENTO", kind AS "MOTIVO_DE_CANCELAMENTO", DATE '2026-06-01' AS "DATA_IMPORTA__O",
    NULL::TEXT AS "URL_2"
FROM mailing_places listed JOIN leads USING (row_id, sheet)
WHERE built = 'alone' AND sheet = 'base_inativa'
