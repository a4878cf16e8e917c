-- uses: cleaning_losses
SELECT
    sheet, phone, row_id, email, email || ';' || phone AS contact_key,
    row_number() OVER (PARTITION BY sheet ORDER BY copy NULLS LAST, row_id) AS position
FROM cleaning_losses
WHERE lost_at IS NULL
