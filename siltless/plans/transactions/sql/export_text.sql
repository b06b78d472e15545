-- uses: text_records
SELECT id, name, company_id, amount, status, created_at, paid_at
FROM text_records
WHERE origin = 'export'
