-- uses: last_call_status, last_chat_status, canonical_phones
SELECT
    canonical AS phone,
    count(*) FILTER (channel = 'call' AND NOT clear) = 0 AS call_ok,
    count(*) FILTER (channel = 'chat' AND NOT clear) = 0 AS chat_ok,
    call_ok AND chat_ok AS may_contact,
    CASE WHEN bool_and(status_retorno = 'retornar') THEN max(day + retorno_em_dias + 1) END AS free_from
FROM (
    SELECT *, status_retorno = 'retornar' AND DATE '2026-06-01' - day > retorno_em_dias AS clear
    FROM (
        SELECT 'call' AS channel, phone_number AS raw, strptime(data_contato, '%d/%m/%Y')::DATE AS day, retorno_em_dias, status_retorno
        FROM last_call_status
        UNION ALL
        SELECT 'chat', contact_id_trimmed, data_contato, retorno_em_dias, status_retorno FROM last_chat_status
    )
) JOIN canonical_phones USING (raw)
GROUP BY canonical
