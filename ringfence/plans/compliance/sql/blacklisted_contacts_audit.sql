-- uses: unique_calls, unique_tickets, canonical_phones
SELECT
    phone, channel, date_trunc('month', began)::DATE AS month,
    count(*) AS contacts, min(began) AS first_at, max(began) AS last_at
FROM (
    SELECT phone, 'call' AS channel, start_agent_date AS began FROM unique_calls
    UNION ALL SELECT phone, 'chat', started_date FROM unique_tickets
)
WHERE began IS NOT NULL AND phone IN (SELECT canonical FROM blacklist JOIN canonical_phones ON raw = telefone)
GROUP BY ALL
