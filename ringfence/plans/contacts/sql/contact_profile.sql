-- uses: canonical_phones
SELECT
    canonical AS phone,
    count(*) FILTER (source = 'lead') AS lead_rows,
    count(*) FILTER (source = 'applicant') AS applicant_rows,
    count(DISTINCT call_id) AS call_count,
    count(DISTINCT call_id) FILTER (wrap_duration > 0) AS answered_count,
    count(DISTINCT ticket_id) AS ticket_count,
    max(began) AS last_contact_at,
    count(compraid) AS order_count,
    coalesce(sum(valortotal), 0)::DECIMAL(28, 2) AS spent
FROM (
    SELECT coalesce(phone_1, phone, celular) AS raw, 'lead' AS source FROM leads
    UNION ALL BY NAME SELECT phone AS raw, 'applicant' AS source FROM applicants
    UNION ALL BY NAME SELECT phone_number AS raw, call_id, wrap_duration, start_agent_date AS began FROM calls
    UNION ALL BY NAME SELECT phonenumber_clean AS raw, ticket_id, started_date AS began FROM chat_tickets
    UNION ALL BY NAME SELECT celular AS raw, compraid, valortotal
        FROM buyers LEFT JOIN (FROM purchases WHERE ambiente = 'P') USING (clienteid)
) JOIN canonical_phones USING (raw)
GROUP BY canonical
