-- uses: call_outcomes
SELECT run_date, phone_number, count(*) FILTER (failed)::INTEGER AS fail_qtd, bool_or(refused) AS nao_acionar
FROM (
    SELECT day::DATE AS run_date, phone_number, failed, refused
    FROM calls
    JOIN call_outcomes ON outcome IS NOT DISTINCT FROM disposition_nivel_1
    JOIN generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) runs(day)
        ON start_agent_date >= day - INTERVAL 6 MONTH AND start_agent_date < day
    WHERE campaign_id IN (1025, 1553, 1605, 1690)
    QUALIFY row_number() OVER (PARTITION BY day, phone_number ORDER BY start_agent_date DESC, call_id DESC) <= 10
)
GROUP BY run_date, phone_number
HAVING nao_acionar OR fail_qtd >= 7
