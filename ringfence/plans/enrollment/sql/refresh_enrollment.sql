-- uses: enrollment_dialer_lists, enrollment_message_lists
SELECT file_name, 'dialer' AS kind, "IES" AS ies, "ANO_MAIOR_NOTA" AS status, NULL::INTEGER AS part, count(*) AS row_count
FROM enrollment_dialer_lists
GROUP BY ALL
UNION ALL
SELECT file_name, 'message', ies, NULL, part, count(*) FROM enrollment_message_lists GROUP BY ALL
