-- uses: repaired_records
SELECT id, name, company_id, amount, status, created_at, paid_at
FROM repaired_records
WHERE origin = 'export'
