-- uses: validated_records
WITH votes AS (
    SELECT name, company_id, count(*) AS n
    FROM validated_records
    WHERE origin = 'export' AND name IS NOT NULL AND company_id IS NOT NULL
    GROUP BY ALL
),
directed AS (
    SELECT 'company_to_name' AS direction, company_id AS lookup_key, name AS other, n FROM votes
    UNION ALL
    SELECT 'name_to_company', name, company_id, n FROM votes
)
SELECT direction, lookup_key, first(other ORDER BY n DESC, other) AS partner, max(n) AS freq,
    sum(n)::BIGINT AS total_votes, count(*) AS partner_count
FROM directed
GROUP BY ALL
