-- uses: sales_calls
SELECT
    *, ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][isodow(data)] || '_W' || ((day(data) - 1) // 7 + 1) AS day_week
FROM (
    SELECT
        area, base_type, campaign_id, tablename, disposition_nivel_1,
        start_agent_date::DATE AS data, hour(start_agent_date)::INTEGER AS hour,
        count(*) AS tentativas, count(*) FILTER (wrap_duration > 0) AS atendidas
    FROM sales_calls
    WHERE start_agent_date >= DATE '2026-05-01'
    GROUP BY ALL
)
