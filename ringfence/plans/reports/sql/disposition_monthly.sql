-- uses: disposition_counts
SELECT
    disposition_nivel_1, data, sum(call_count)::BIGINT AS total,
    (sum(sum(call_count)) OVER (PARTITION BY data))::BIGINT AS total_mes
FROM disposition_counts
GROUP BY disposition_nivel_1, data
QUALIFY disposition_nivel_1 IS NOT NULL
