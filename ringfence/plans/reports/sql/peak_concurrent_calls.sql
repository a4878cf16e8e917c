WITH spans AS (
    SELECT DISTINCT call_id, campaign_id, start_agent_date AS began, end_agent_date AS ended
    FROM calls WHERE end_agent_date > start_agent_date
), spanned_days AS (
    SELECT *, unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY))::DATE AS day FROM spans
), loads AS (
    SELECT own.call_id, own.campaign_id, own.began, other.day, count(*) AS in_progress
    FROM spans own JOIN spanned_days other
        ON own.campaign_id IS NOT DISTINCT FROM other.campaign_id AND own.began::DATE = other.day
        AND other.began <= own.began AND own.began < other.ended
    GROUP BY ALL
)
SELECT campaign_id, day, count(*) AS started, max(in_progress) AS peak, first(began ORDER BY in_progress DESC, began) AS peak_at
FROM loads
GROUP BY campaign_id, day
