-- uses: unique_calls, call_outcomes
WITH timed AS (
    FROM unique_calls WHERE phone IS NOT NULL AND start_agent_date IS NOT NULL
), talks AS (
    SELECT phone, start_agent_date, call_id, wait_days, opted_out
    FROM timed JOIN call_outcomes ON outcome IS NOT DISTINCT FROM disposition_nivel_1
    WHERE answered
    QUALIFY call_id = max(call_id) OVER (PARTITION BY phone, start_agent_date)
)
SELECT
    timed.call_id, timed.phone, talks.call_id AS prior_call_id,
    (timed.start_agent_date::DATE - talks.start_agent_date::DATE)::INTEGER AS days_since,
    wait_days, if(opted_out, 'opt_out', 'too_soon') AS reason
FROM timed ASOF JOIN talks ON timed.phone = talks.phone AND timed.start_agent_date > talks.start_agent_date
WHERE opted_out OR days_since <= wait_days
