-- uses: canonical_phones, clean_emails, call_score_list, chat_score_list, call_counts, recent_sales, last_call_status, last_chat_status
-- SQL cannot open workbooks, so this needs in_flight_list as a table.
SELECT reason, canonical AS phone, cleaned AS email
FROM (
    SELECT 'blacklisted' AS reason, telefone AS spelling, NULL AS address FROM blacklist
    UNION ALL SELECT 'call_score', phone_number, NULL FROM call_score_list
    UNION ALL SELECT 'chat_score', phone_number, NULL FROM chat_score_list
    UNION ALL SELECT 'recent_buyer', celular, email FROM recent_sales
    UNION ALL SELECT 'call_optout', phone_number, customer_id FROM last_call_status WHERE status_retorno <> 'retornar'
    UNION ALL SELECT 'chat_optout', contact_id_trimmed, NULL FROM last_chat_status WHERE status_retorno <> 'retornar'
)
JOIN canonical_phones ON canonical_phones.raw = spelling
LEFT JOIN clean_emails ON clean_emails.raw = address
UNION ALL
SELECT 'in_flight', fone_1, NULL FROM in_flight_list
UNION ALL
SELECT 'over_called', canonical, NULL FROM call_counts JOIN canonical_phones ON raw = phone_number
GROUP BY canonical HAVING sum(total_calls) > 10
