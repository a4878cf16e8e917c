-- uses: cleaning_losses, lead_suppression_flags
SELECT
    sheet, step_no::INTEGER AS step_no,
    ['repeated_copy', 'no_email', 'not_mobile', 'repeated_phone', 'blacklisted', 'in_flight', 'call_score', 'chat_score',
     'over_called', 'recent_buyer', 'call_optout', 'chat_optout'][step_no] AS step,
    count(*) FILTER (removed_at = step_no) AS removed,
    count(*) FILTER (removed_at IS NULL OR removed_at > step_no) AS remaining
FROM (
    SELECT sheet, unnest(generate_series(1, 12)) AS step_no, coalesce(lost_at, 4 + list_position(
        [blacklisted, in_flight, call_score, chat_score, over_called, recent_buyer, call_optout, chat_optout], true
    )) AS removed_at
    FROM cleaning_losses LEFT JOIN lead_suppression_flags USING (row_id, sheet)
)
GROUP BY sheet, step_no
