-- uses: transaction_versions, transactions_quality_gate
WITH judged AS (
    SELECT transaction_versions.*, coalesce(NOT passed, false) AS withdrawn
    FROM transaction_versions LEFT JOIN transactions_quality_gate USING (batch_id)
),
earlier AS (SELECT * FROM judged QUALIFY age = max(age) OVER (PARTITION BY id)),
later AS (SELECT * FROM judged WHERE NOT withdrawn QUALIFY age = max(age) OVER (PARTITION BY id))
SELECT id,
    CASE WHEN NOT earlier.withdrawn THEN 'kept' WHEN later.age IS NULL THEN 'removed'
        ELSE 'restored' END AS action,
    CASE WHEN earlier.withdrawn THEN earlier.record_id END AS withdrawn_record_id,
    later.name, later.company_id, later.amount, later.status, later.created_at, later.paid_at,
    later.updated_at, later.record_id
FROM earlier LEFT JOIN later USING (id)
