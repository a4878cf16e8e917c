-- uses: mailing_places
SELECT
    file_name, position, requestid AS "Id_do_cliente_", nome AS "Nome", NULL::TEXT AS "CPF", listed.email AS "E_mail",
    listed.phone AS "Fone_1", NULL::TEXT AS "Fone_2", NULL::TEXT AS "Fone_3", NULL::TEXT AS "Fone_4",
    'Carrinho Abandonado' AS "ORIGEM", programa AS "ORIGEM_DO_LEAD2", NULL::TEXT AS "PROFISSAO", NULL::TEXT AS "ESPECIALIDADE",
    NULL::TEXT AS "LEAD_SCORING", programa AS "PRODUTO", data AS "A_LTIMO_REGISTRO", NULL::TEXT AS "LOGRADOURO",
    NULL::TEXT AS "BAIRRO", NULL::TEXT AS "CIDADE", NULL::TEXT AS "UF", NULL::TEXT AS "CEP", NULL::TEXT AS "DATA_NASCIMENTO",
    NULL::TEXT AS "DADOS_DO_PAGAMENTO", NULL::TEXT AS "MOTIVO_DE_CANCELAMENTO", DATE '2026-06-01' AS "DATA_IMPORTA__O",
    listed.phone || ';' || nome || ';' || produtos AS "URL_2"
FROM mailing_places listed JOIN leads USING (row_id, sheet)
WHERE built = 'alone' AND sheet = 'base_carrinho'
