-- uses: numbered_calls
SELECT
    phone_number,
    count(*) FILTER (failed)::INTEGER AS fail_qtd,
    bool_or(refused) AS nao_acionar,
    max(end_agent_date) FILTER (place = 1) AS data_tag1
FROM numbered_calls
WHERE place <= 10
GROUP BY phone_number
HAVING nao_acionar OR fail_qtd >= 7
