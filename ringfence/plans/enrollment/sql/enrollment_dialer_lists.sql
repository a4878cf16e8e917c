-- uses: enrollment_base
SELECT
    row_id, upper(format('CAP_OPS_{}_{}_202661_{}_VOL{}.CSV', campaign_id, ies, status, size)) AS file_name, campaign_id,
    ies AS "IES", cod_candidato AS "COD_CANDIDATO", nome AS "NOME_CANDIDATO", email AS "EMAIL_CANDIDATO",
    contact_id AS "CONTACT_ID", cpf AS "CPF_INSCRITO", celular AS "CELULAR", data_inscricao AS "DATA_INSCRICAO",
    polo AS "POLO", curso AS "Curso_Escolhido", tipo_ingresso AS "TIPO_INGRESSO", status AS "ANO_MAIOR_NOTA",
    data_do_lead AS "MAIOR_NOTA", data_da_tabulacao AS "DESCONTO", last_tab AS "FAIXA_DESCONTO"
FROM (
    SELECT
        *, count(*) OVER (PARTITION BY ies, status) AS size,
        CASE ies WHEN 'IES14' THEN 1679 WHEN 'IES43' THEN 1680 ELSE 1681 END AS campaign_id
    FROM enrollment_base
    WHERE qtd_hsm <= 10
)
WHERE size > 10
