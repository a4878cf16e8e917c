SELECT * FROM applicants
WHERE subscription_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY last_activity_at DESC NULLS LAST, row_id DESC) = 1
