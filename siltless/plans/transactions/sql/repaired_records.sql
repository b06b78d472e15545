-- uses: validated_records, company_name_lookups
-- Export and updates, both repaired by the votes of the export.
SELECT r.* REPLACE (
    coalesce(r.name, names.partner) AS name, coalesce(r.company_id, ids.partner) AS company_id
)
FROM validated_records r
LEFT JOIN company_name_lookups names
    ON names.direction = 'company_to_name' AND names.lookup_key = r.company_id
LEFT JOIN company_name_lookups ids ON ids.direction = 'name_to_company' AND ids.lookup_key = r.name
WHERE r.id IS NOT NULL
