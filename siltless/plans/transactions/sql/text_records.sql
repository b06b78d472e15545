-- The export and the updates, with null tokens and outer white space removed.
WITH records AS (
    SELECT 'export' AS origin, * FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'update' AS origin, * FROM transaction_updates
),
without_tokens AS (
    SELECT origin, record_id, batch_id, received_at, updated_at,
        CASE WHEN COLUMNS('^(id|name|company_id|amount|status|created_at|paid_at)$')
            NOT IN ('', 'NULL', 'null', 'NaN', 'nan')
        THEN COLUMNS('^(id|name|company_id|amount|status|created_at|paid_at)$') END
    FROM records
)
SELECT * EXCLUDE (id, name, company_id, status),
    regexp_replace(
        COLUMNS('^(id|name|company_id|status)$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
    )
FROM without_tokens
