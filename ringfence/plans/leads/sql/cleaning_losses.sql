-- uses: canonical_phones, clean_emails
-- Each lead of the three sheets, with the number of the cleaning step that removes it, if any.
SELECT * REPLACE (
    coalesce(lost_at, if(row_number() OVER (PARTITION BY sheet, phone, lost_at ORDER BY copy NULLS LAST, row_id) > 1, 4, NULL)) AS lost_at
)
FROM (
    SELECT row_id, sheet, copy, canonical AS phone, cleaned AS email, CASE
        WHEN copy IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY sheet, copy) THEN 1
        WHEN coalesce(cleaned, '') = '' THEN 2
        WHEN coalesce(canonical, '') NOT LIKE '__9________' THEN 3
    END AS lost_at
    FROM leads
    LEFT JOIN clean_emails ON clean_emails.raw = email
    LEFT JOIN canonical_phones
        ON canonical_phones.raw = CASE sheet WHEN 'base_inativa' THEN phone_1 WHEN 'base_ATIVA' THEN phone ELSE celular END
    WHERE sheet IN ('base_inativa', 'base_ATIVA', 'base_carrinho')
)
