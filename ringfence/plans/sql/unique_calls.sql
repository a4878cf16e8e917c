-- uses: canonical_phones
SELECT DISTINCT calls.*, canonical AS phone, coalesce(wrap_duration > 0, false) AS answered
FROM calls LEFT JOIN canonical_phones ON raw = phone_number
