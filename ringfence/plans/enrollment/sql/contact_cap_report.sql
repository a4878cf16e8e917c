-- uses: enrollment_base
SELECT
    ies, counter, count(*) AS applicants, count(*) FILTER (value <= 10) AS within_cap,
    count(*) FILTER (value < 10) AS below_cap, default_cap, count(*) FILTER (value < default_cap) AS below_default
FROM (
    SELECT *, max(value) OVER (PARTITION BY counter) AS default_cap
    FROM (
        SELECT ies, 'qtd_hsm' AS counter, qtd_hsm::BIGINT AS value FROM enrollment_base
        UNION ALL SELECT ies, 'qtd_call', coalesce(qtd_call, 0) FROM enrollment_base
    )
)
GROUP BY ies, counter, default_cap
