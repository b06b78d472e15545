SELECT id, name, company_id, amount, status, created_at, paid_at FROM raw_transactions
UNION ALL
SELECT id, name, company_id, amount, status, created_at, paid_at FROM transaction_updates
