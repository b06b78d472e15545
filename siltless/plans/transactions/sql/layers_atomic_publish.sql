-- uses: typed_records, transactions_silver, transactions_master_refresh
WITH clean AS (
    SELECT 'export' AS origin, name, created_at, amount FROM transactions_silver
    UNION ALL
    SELECT 'update', name, created_at, amount FROM transactions_master_refresh
),
contents AS (
    SELECT 'bronze' AS layer, origin, name, if(amount >= 0 AND amount < 1e9, amount, 0) AS money
    FROM typed_records
    UNION ALL
    SELECT unnest(['silver', 'master']), origin, name, coalesce(amount, 0) FROM clean
    UNION ALL
    SELECT 'gold', origin, name, coalesce(sum(amount), 0) FROM clean GROUP BY origin, name, created_at
),
shown AS (
    SELECT unnest(['bronze', 'silver', 'gold', 'master']) AS layer, *
    FROM (VALUES ('before', 'export'), ('stopped', 'export'), ('after', 'update')) v(phase, origin)
)
SELECT layer, phase, count(money) AS row_count, count(DISTINCT name) AS name_count,
    coalesce(sum(money), 0) AS amount_sum
FROM shown LEFT JOIN contents USING (layer, origin)
GROUP BY ALL
