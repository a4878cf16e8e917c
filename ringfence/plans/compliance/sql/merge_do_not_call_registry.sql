-- uses: unique_calls, call_outcomes, canonical_phones
WITH talks AS (
    SELECT phone, start_agent_date, call_id, if(opted_out, call_id, NULL) AS opt_out
    FROM unique_calls JOIN call_outcomes ON outcome IS NOT DISTINCT FROM disposition_nivel_1
    WHERE answered AND phone IS NOT NULL
), versions AS (
    SELECT
        phone,
        last(opt_out ORDER BY start_agent_date, call_id) FILTER (start_agent_date < DATE '2026-05-01') AS in_may,
        last(opt_out ORDER BY start_agent_date, call_id) FILTER (start_agent_date < DATE '2026-06-01') AS in_june
    FROM talks
    GROUP BY phone
), barred AS (
    SELECT DISTINCT canonical AS phone, true AS listed FROM blacklist JOIN canonical_phones ON raw = telefone
)
SELECT phone, listed IS NOT NULL AS blacklisted, if(blacklisted, in_june, coalesce(in_june, in_may)) AS optout_call_id, CASE
    WHEN NOT blacklisted AND in_may IS NULL THEN 'insert'
    WHEN NOT blacklisted AND in_june IS NULL THEN 'delete'
    WHEN in_may IS DISTINCT FROM in_june THEN 'update'
    ELSE 'keep'
END AS change
FROM versions FULL JOIN barred USING (phone)
WHERE listed OR in_may IS NOT NULL OR in_june IS NOT NULL
