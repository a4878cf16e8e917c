-- uses: canonical_phones
SELECT
    user_id, program, canonical AS phone, end_date, (end_date - DATE '2026-06-01')::INTEGER AS days_left,
    coalesce((
        SELECT sum(valor_total) FROM (SELECT DISTINCT * FROM payments)
        WHERE cliente = user_id AND data_baixa IS NULL AND data_vencto < DATE '2026-06-01'
    ), 0)::DECIMAL(28, 2) AS overdue
FROM (SELECT user_id, program, max(end_date) AS end_date FROM subscriptions WHERE program IS NOT NULL GROUP BY 1, 2)
JOIN buyers ON clienteid = user_id
JOIN canonical_phones ON raw = concat(ddd, buyers.phone)
WHERE end_date >= DATE '2026-06-01' AND end_date < DATE '2026-08-01' AND canonical LIKE '__9________'
    AND canonical NOT IN (SELECT canonical FROM blacklist JOIN canonical_phones ON raw = telefone)
