-- uses: numbered_calls
SELECT
    phone_number, right(phone_number, 11) AS phone, customer_id, disposition_nivel_1,
    strftime(start_agent_date, '%d/%m/%Y') AS data_contato,
    wait_days AS retorno_em_dias,
    if(opted_out, 'Não retornar', 'retornar') AS status_retorno
FROM numbered_calls
WHERE wrap_duration > 0
QUALIFY place = min(place) OVER (PARTITION BY phone_number)
