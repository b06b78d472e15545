-- uses: validated_records
WITH sole_bearers AS (
    SELECT name, min(company_id) AS company_id FROM companies GROUP BY name HAVING count(*) = 1
)
SELECT id, coalesce(r.name, c.name) AS name, coalesce(r.company_id, s.company_id) AS company_id,
    amount, status, created_at, paid_at,
    CASE
        WHEN r.name IS NULL AND c.name IS NOT NULL THEN 'name'
        WHEN r.company_id IS NULL AND s.company_id IS NOT NULL THEN 'company_id'
    END AS repaired
FROM validated_records r
LEFT JOIN companies c ON c.company_id = r.company_id
LEFT JOIN sole_bearers s ON s.name = r.name
WHERE origin = 'export' AND id IS NOT NULL
