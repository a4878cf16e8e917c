SELECT
    right(phonenumber_clean, 11) AS phone_number, tag, closed_date,
    row_number() OVER (PARTITION BY right(phonenumber_clean, 11) ORDER BY started_date DESC, ticket_id DESC) AS place
FROM chat_tickets
WHERE ticket_router IN ('saudeativo', 'saudeativo2', 'saudereceptivo') AND started_date >= DATE '2025-12-01'
