-- uses: lead_suppression_flags
SELECT sheet, reason, count(*) AS flagged, count(*) FILTER (reasons = 1) AS only_reason
FROM (
    SELECT sheet, reason, count(*) OVER (PARTITION BY row_id) AS reasons
    FROM lead_suppression_flags UNPIVOT (
        applies FOR reason IN (blacklisted, in_flight, call_score, chat_score, over_called, recent_buyer, call_optout, chat_optout)
    )
    WHERE applies
)
GROUP BY sheet, reason
