-- uses: standardize_leads, clean_emails, suppression_entries, contact_cooldowns
-- The leads that pass screening, before a segment is chosen and repeated contacts are dropped.
SELECT sheet, cleaned AS email, digits AS phone, row_id, cleaned || ';' || digits AS copy, area, type, program
FROM (
    SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM standardize_leads
    QUALIFY copy IS NULL OR row_id = min(row_id) OVER (PARTITION BY sheet, copy)
) JOIN clean_emails ON raw = email
WHERE cleaned <> '' AND digits LIKE '__9________'
    AND digits NOT IN (SELECT phone FROM suppression_entries WHERE reason NOT LIKE '%optout')
    AND digits NOT IN (SELECT phone FROM contact_cooldowns WHERE NOT may_contact)
