-- uses: numbered_tickets
SELECT
    phone_number,
    count(*) FILTER (regexp_matches(lower(tag), 'automatica|relacionado|cae'))::INTEGER AS fail_qtd,
    count(*) FILTER (regexp_matches(lower(tag), 'recusa|acionar|interesse|errado')) > 0 AS nao_acionar,
    max(closed_date) FILTER (place = 1) AS data_tag1
FROM numbered_tickets
WHERE place <= 10
GROUP BY phone_number
HAVING nao_acionar OR fail_qtd >= 7
