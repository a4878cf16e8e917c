-- uses: unique_calls
-- SQL cannot open workbooks, so this needs in_flight_list as a table.
SELECT
    file_name, count(DISTINCT fone_1) AS phones, count(DISTINCT phone) AS dialed,
    count(DISTINCT phone) FILTER (answered) AS reached, count(call_id) AS attempts, dialed / phones AS penetration
FROM in_flight_list
JOIN mailing_files ON path = 'upload/' || file_name
LEFT JOIN unique_calls ON phone = fone_1 AND start_agent_date >= modified_at
GROUP BY file_name
