-- uses: canonical_phones
SELECT DISTINCT chat_tickets.*, canonical AS phone
FROM chat_tickets LEFT JOIN canonical_phones ON raw = phonenumber_clean
