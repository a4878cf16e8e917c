SELECT
    sheet, count(*) AS total_rows, count(*) - count(copy) AS null_keys,
    count(*) FILTER (regexp_full_match(copy, '[\s\v\x{85}\pZ]*')) AS blank_keys,
    count(*) - count(DISTINCT copy) - least(null_keys, 1) AS duplicate_keys
FROM leads
GROUP BY sheet
