-- uses: enrollment_base
SELECT
    row_id, format('CAP_OPS_GERAL_HSM_1_6_2026_{}_Vol{}_Pt{}.csv', ies, count(*) OVER (PARTITION BY ies, part), part) AS file_name,
    ies, part, celular,
    coalesce(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], ''), '') AS nome
FROM (
    SELECT
        row_id, ies, celular, regexp_extract_all(split_part(nome, ' ', 1), '\pL[\pL\pM]*|\PL+') AS runs,
        count(*) OVER (PARTITION BY ies) AS size,
        ceil(row_number() OVER (PARTITION BY ies ORDER BY row_id) / ceil(size / 4))::INTEGER AS part
    FROM enrollment_base
    WHERE qtd_hsm < 10
)
WHERE size >= 10
