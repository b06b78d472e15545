-- uses: validated_records
WITH second_export AS (SELECT * FROM validated_records WHERE origin = 'update'),
votes AS (
    SELECT name, company_id, count(*) AS n
    FROM second_export
    WHERE name IS NOT NULL AND company_id IS NOT NULL
    GROUP BY ALL
),
names AS (SELECT company_id, first(name ORDER BY n DESC, name) AS best FROM votes GROUP BY ALL),
ids AS (SELECT name, first(company_id ORDER BY n DESC, company_id) AS best FROM votes GROUP BY ALL),
clean AS (
    SELECT id, coalesce(r.name, names.best) AS name, coalesce(r.company_id, ids.best) AS company_id,
        amount, status, created_at, paid_at
    FROM second_export r LEFT JOIN names USING (company_id) LEFT JOIN ids USING (name)
    WHERE id IS NOT NULL
),
days AS (
    SELECT name, created_at,
        count(*) AS tx_count_by_name_day,
        coalesce(sum(amount), 0) AS amount_sum_by_name_day,
        avg(amount) AS amount_avg_by_name_day,
        count(*) FILTER (status = 'paid') AS paid_count_by_name_day
    FROM clean
    GROUP BY ALL
)
SELECT * FROM clean LEFT JOIN days USING (name, created_at)
