-- uses: unique_calls
SELECT
    least(number, 21)::INTEGER AS attempt_no, count(*) AS attempts, count(*) FILTER (answered) AS answers,
    count(*) FILTER (answered AND number_of_kind = 1) AS first_answers, answers / attempts AS rate
FROM (
    SELECT
        answered,
        row_number() OVER (PARTITION BY phone ORDER BY start_agent_date, call_id) AS number,
        row_number() OVER (PARTITION BY phone, answered ORDER BY start_agent_date, call_id) AS number_of_kind
    FROM unique_calls
    WHERE phone IS NOT NULL AND start_agent_date IS NOT NULL
)
GROUP BY 1
