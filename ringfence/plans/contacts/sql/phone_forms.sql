-- uses: canonical_phones
SELECT
    raw, occurrences, regexp_replace(raw, '[^0-9]', '', 'g') AS digits,
    regexp_replace(digits, '^55', '') AS without_55, right(digits, 11) AS last_11_digits,
    right(raw, 11) AS last_11_chars, right(translate(raw, '()- ', ''), 11) AS last_11_stripped,
    substr(raw, 3, 11) AS chars_3_to_13, canonical, coalesce(canonical LIKE '__9________', false) AS is_mobile
FROM (
    SELECT raw, count(*) AS occurrences
    FROM (SELECT phone_number AS raw FROM calls UNION ALL SELECT telefone FROM blacklist UNION ALL SELECT celular FROM buyers)
    WHERE raw IS NOT NULL
    GROUP BY raw
) LEFT JOIN canonical_phones USING (raw)
