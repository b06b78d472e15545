-- uses: validated_records
WITH received AS (
    SELECT *, received_at::DATE AS load_date FROM validated_records WHERE origin = 'update'
),
votes AS (
    SELECT load_date, name, company_id, count(*) AS n
    FROM received
    WHERE name IS NOT NULL AND company_id IS NOT NULL
    GROUP BY ALL
),
names AS (
    SELECT load_date, company_id, first(name ORDER BY n DESC, name) AS best FROM votes GROUP BY ALL
),
ids AS (
    SELECT load_date, name, first(company_id ORDER BY n DESC, company_id) AS best
    FROM votes
    GROUP BY ALL
)
SELECT record_id, load_date, id, coalesce(r.name, names.best) AS name,
    coalesce(r.company_id, ids.best) AS company_id, amount, status, created_at, paid_at
FROM received r
LEFT JOIN names USING (load_date, company_id)
LEFT JOIN ids USING (load_date, name)
WHERE id IS NOT NULL
