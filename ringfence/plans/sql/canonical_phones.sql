-- Every phone spelling in the tables that holds a digit, with its canonical form.
SELECT raw, CASE WHEN length(digits) IN (12, 13) AND digits LIKE '55%' THEN digits[3:] ELSE digits END AS canonical
FROM (
    SELECT raw, regexp_replace(raw, '[^0-9]', '', 'g') AS digits
    FROM (
        SELECT phone_number AS raw FROM calls
        UNION SELECT unnest([phonenumber_clean, right(phonenumber_clean, 11), substr(contact_id, 3, 11)]) FROM chat_tickets
        UNION SELECT unnest([phone_1, phone, celular]) FROM leads
        UNION SELECT unnest([celular, right(translate(celular, '()- ', ''), 11), concat(ddd, phone)]) FROM buyers
        UNION SELECT phone FROM applicants
        UNION SELECT telefone FROM blacklist
    )
)
WHERE digits <> ''
