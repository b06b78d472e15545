-- uses: export_text
SELECT name,
    count(DISTINCT company_id) AS company_ids,
    count(DISTINCT company_id) FILTER (regexp_full_match(company_id, '[0-9a-fA-F]{40}'))
        AS valid_company_ids,
    count(*) AS row_count
FROM export_text
WHERE name IS NOT NULL AND company_id IS NOT NULL
GROUP BY name
HAVING company_ids > 1
