-- Every email spelling in the tables, stripped of Unicode white space and lower-cased.
SELECT raw, lower(regexp_replace(raw, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS cleaned
FROM (
    SELECT email AS raw FROM leads
    UNION SELECT unnest([email, lower(email)]) FROM buyers
    UNION SELECT email FROM applicants
    UNION SELECT customer_id FROM calls
)
