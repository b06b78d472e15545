-- uses: transaction_versions
SELECT id, name, company_id, amount, status, created_at, paid_at, updated_at, record_id
FROM transaction_versions
WHERE origin = 'export' OR received_at < TIMESTAMP '2024-04-06'
QUALIFY age = max(age) OVER (PARTITION BY id)
