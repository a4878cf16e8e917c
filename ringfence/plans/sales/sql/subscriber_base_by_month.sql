SELECT
    program, month_end, count(*) FILTER (is_active) AS active,
    count(*) FILTER (is_active AND NOT was_active) AS gained, count(*) FILTER (was_active AND NOT is_active) AS lost
FROM (
    SELECT
        program, user_id, last_day(month) AS month_end,
        bool_or(last_day(month) BETWEEN start_date AND end_date) AS is_active,
        bool_or(month::DATE - 1 BETWEEN start_date AND end_date) AS was_active
    FROM (
        SELECT *, unnest(generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2026-05-01', INTERVAL 1 MONTH)) AS month
        FROM subscriptions
        WHERE user_id IS NOT NULL AND program IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    )
    GROUP BY 1, 2, 3
)
WHERE is_active OR was_active
GROUP BY program, month_end
