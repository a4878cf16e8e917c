-- uses: dialer_hourly
SELECT *, tentativas > 100 AS enough_attempts, (rank() OVER (ORDER BY tx DESC))::INTEGER AS position
FROM (
    SELECT
        area, base_type, sum(tentativas)::BIGINT AS tentativas, sum(atendidas)::BIGINT AS atendidas,
        round_even(10000 * sum(atendidas) / sum(tentativas), 0) / 100 AS tx
    FROM dialer_hourly
    WHERE base_type IS NOT NULL
    GROUP BY area, base_type
)
