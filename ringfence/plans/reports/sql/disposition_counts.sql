-- uses: sales_calls
SELECT strftime(start_agent_date, '%m/%Y') AS data, disposition_nivel_1, call_type, count(*) AS call_count
FROM sales_calls
WHERE start_agent_date >= DATE '2025-04-01'
GROUP BY ALL
