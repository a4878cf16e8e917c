SELECT
    row_id, count(DISTINCT call_id) AS attempts, min(start_agent_date) AS first_call_at,
    min(start_agent_date) FILTER (wrap_duration > 0) AS first_answer_at,
    (epoch_us(first_call_at) - epoch_us(registration_at)) // 60000000 AS minutes_to_call
FROM applicants LEFT JOIN calls
    ON nullif(right(regexp_replace(phone, '[^0-9]', '', 'g'), 11), '') = right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 11)
    AND start_agent_date >= registration_at AND start_agent_date < registration_at + INTERVAL 720 HOUR
WHERE registration_at IS NOT NULL
GROUP BY row_id, registration_at
