-- uses: screenable_leads
SELECT * FROM screenable_leads
QUALIFY row_id = min(row_id) OVER (PARTITION BY sheet, email, phone)
