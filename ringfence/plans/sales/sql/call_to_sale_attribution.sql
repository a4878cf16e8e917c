-- uses: dated_orders, unique_calls, canonical_phones
SELECT compraid, ordered_at, valortotal, call_id, campaign_id, tablename
FROM dated_orders
LEFT JOIN canonical_phones ON raw = celular
LEFT JOIN (FROM unique_calls WHERE answered)
    ON phone = canonical AND start_agent_date BETWEEN ordered_at - INTERVAL 168 HOUR AND ordered_at
WHERE is_valid AND datahora IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY compraid ORDER BY start_agent_date DESC, call_id DESC) = 1
