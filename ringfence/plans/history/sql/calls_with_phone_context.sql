SELECT
    telefone, row_number() OVER newest AS rn, call_id,
    count(*) OVER (PARTITION BY telefone) AS qtd_call,
    first_value(disposition_nivel_1) OVER newest AS last_tab
FROM (
    SELECT *, right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 11) AS telefone
    FROM calls WHERE start_agent_date >= DATE '2026-05-01'
)
WINDOW newest AS (PARTITION BY telefone ORDER BY start_agent_date DESC, call_id DESC)
