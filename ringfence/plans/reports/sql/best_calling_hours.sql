-- uses: sales_calls
SELECT *, (rank() OVER (PARTITION BY area ORDER BY enough_attempts DESC, rate DESC))::INTEGER AS position
FROM (
    SELECT
        area, isodow(start_agent_date)::INTEGER AS weekday, hour(start_agent_date)::INTEGER AS hour,
        count(DISTINCT call_id) AS attempts, count(DISTINCT call_id) FILTER (wrap_duration > 0) AS answers,
        answers / attempts AS rate, attempts > 100 AS enough_attempts
    FROM sales_calls
    GROUP BY 1, 2, 3
)
