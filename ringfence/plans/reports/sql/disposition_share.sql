-- uses: sales_calls
SELECT
    *,
    (sum(quantidade) OVER (PARTITION BY data))::BIGINT AS total,
    round_even(10000 * quantidade / nullif(total, 0), 0) / 100 AS share,
    (rank() OVER (PARTITION BY data ORDER BY quantidade DESC))::INTEGER AS position
FROM (
    SELECT start_agent_date::DATE AS data, disposition_nivel_1, count(*) FILTER (wrap_duration > 0) AS quantidade
    FROM sales_calls
    WHERE start_agent_date >= DATE '2026-05-01' AND disposition_nivel_1 IS NOT NULL
    GROUP BY ALL
)
