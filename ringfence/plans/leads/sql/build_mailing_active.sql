-- uses: mailing_places
SELECT
    file_name, position, program AS "Id_do_cliente_", name AS "Nome", cpf AS "CPF", listed.email AS "E_mail",
    listed.phone AS "Fone_1", phone_alt AS "Fone_2", NULL::TEXT AS "Fone_3", NULL::TEXT AS "Fone_4", 'BASE ATIVA' AS "ORIGEM",
    'BASE ATIVA ' || program AS "ORIGEM_DO_LEAD2", area AS "PROFISSAO", expertise AS "ESPECIALIDADE",
    NULL::TEXT AS "LEAD_SCORING", program AS "PRODUTO", NULL::TEXT AS "A_LTIMO_REGISTRO", address AS "LOGRADOURO",
    NULL::TEXT AS "BAIRRO", city AS "CIDADE", NULL::TEXT AS "UF", NULL::TEXT AS "CEP", birth_date AS "DATA_NASCIMENTO",
    payment_type AS "DADOS_DO_PAGAMENTO", invoice_type AS "MOTIVO_DE_CANCELAMENTO", DATE '2026-06-01' AS "DATA_IMPORTA__O",
    end_date AS "URL_2"
FROM mailing_places listed JOIN leads USING (row_id, sheet)
WHERE built = 'alone' AND sheet = 'base_ATIVA'
