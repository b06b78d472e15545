-- The initial list and each change once, numbered per company.
SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY change_id NULLS FIRST) AS step
FROM (
    SELECT DISTINCT company_id, change_id, op, changed_at, before_row, after_row.name,
        after_row.parent_company_id, after_row.sector, after_row.territory
    FROM company_changes
    UNION ALL BY NAME
    SELECT * EXCLUDE (updated_at), 'listed' AS op FROM companies
)
