SELECT phone_number, disposition_nivel_1, count(*) AS total_calls
FROM calls
WHERE campaign_id IN (1025, 1299, 1553, 1605) AND start_agent_date >= DATE '2026-04-01'
GROUP BY ALL
