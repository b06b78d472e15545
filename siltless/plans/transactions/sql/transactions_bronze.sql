-- uses: typed_records
SELECT id, name, company_id, amount, status, created_at, paid_at
FROM typed_records
WHERE origin = 'export'
