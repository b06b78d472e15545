-- uses: company_name_lookups
SELECT coalesce(c.company_id, lookup_key) AS company_id,
    CASE
        WHEN c.company_id IS NULL THEN 'not_in_master'
        WHEN lookup_key IS NULL THEN 'not_observed'
        ELSE 'name_differs'
    END AS finding,
    partner AS observed_name, c.name AS master_name, coalesce(total_votes, 0) AS votes
FROM (SELECT * FROM company_name_lookups WHERE direction = 'company_to_name')
FULL JOIN companies c ON c.company_id = lookup_key
WHERE coalesce(partner <> c.name, true)
