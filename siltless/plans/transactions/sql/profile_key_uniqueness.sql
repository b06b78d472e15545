-- uses: export_text
WITH keys AS (
    SELECT 'id' AS key_name, id IS NULL AS has_null, count(*) AS n FROM export_text GROUP BY id
    UNION ALL
    SELECT 'compound', (name || company_id || amount || created_at) IS NULL, count(*)
    FROM export_text
    GROUP BY name, company_id, amount, created_at
)
SELECT key_name,
    coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_rows,
    count(n) FILTER (NOT has_null) AS distinct_keys,
    count(n) FILTER (NOT has_null AND n > 1) AS repeated_keys,
    coalesce(sum(n - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows
FROM (VALUES ('id'), ('compound')) candidates (key_name) LEFT JOIN keys USING (key_name)
GROUP BY ALL
