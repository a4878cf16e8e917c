-- uses: clean_contacts, suppression_entries
SELECT
    row_id, sheet, phone, email,
    'blacklisted' IN reasons AS blacklisted, 'in_flight' IN reasons AS in_flight,
    'call_score' IN reasons AS call_score, 'chat_score' IN reasons AS chat_score,
    'over_called' IN reasons AS over_called, 'recent_buyer' IN reasons AS recent_buyer,
    'call_optout' IN reasons AS call_optout, 'chat_optout' IN reasons AS chat_optout,
    len(reasons) = 0 AS callable
FROM (
    SELECT *, coalesce((
        SELECT list(reason) FROM suppression_entries entry
        WHERE entry.phone = contact.phone AND (reason NOT IN ('recent_buyer', 'call_optout') OR entry.email = contact.email)
    ), []) AS reasons
    FROM clean_contacts contact
)
