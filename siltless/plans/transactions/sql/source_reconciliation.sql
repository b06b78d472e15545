-- uses: validated_records
SELECT created_at,
    count(*) AS source_rows,
    count(id) AS master_rows,
    count(*) - count(id) AS dropped_rows,
    count(DISTINCT id) AS master_ids,
    coalesce(sum(amount), 0) AS source_amount,
    coalesce(sum(amount) FILTER (id IS NOT NULL), 0) AS master_amount,
    coalesce(sum(amount) FILTER (id IS NULL), 0) AS dropped_amount
FROM validated_records
WHERE origin = 'export'
GROUP BY ALL
