-- uses: call_outcomes
SELECT *, row_number() OVER (PARTITION BY phone_number ORDER BY start_agent_date DESC, call_id DESC) AS place
FROM calls JOIN call_outcomes ON outcome IS NOT DISTINCT FROM disposition_nivel_1
WHERE campaign_id IN (1025, 1553, 1605, 1690) AND start_agent_date >= DATE '2025-12-01'
