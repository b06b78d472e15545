-- uses: company_events
SELECT e.change_id, e.company_id, prior.change_id AS previous_change_id,
    CASE
        WHEN coalesce(prior.op, 'd') = 'd' THEN if(e.op = 'c', NULL, 'not_found')
        WHEN e.op = 'c' THEN 'already_exists'
        WHEN e.before_row.name IS DISTINCT FROM prior.name
            OR e.before_row.parent_company_id IS DISTINCT FROM prior.parent_company_id
            OR e.before_row.sector IS DISTINCT FROM prior.sector
            OR e.before_row.territory IS DISTINCT FROM prior.territory THEN 'before_mismatch'
    END AS problem
FROM company_events e
LEFT JOIN company_events prior ON prior.company_id = e.company_id AND prior.step = e.step - 1
WHERE e.change_id IS NOT NULL AND problem IS NOT NULL
