-- uses: company_events
SELECT e.company_id,
    row_number() OVER (PARTITION BY e.company_id ORDER BY e.step)::INT AS version_no,
    e.name, e.parent_company_id, e.sector, e.territory,
    e.changed_at AS valid_from, later.changed_at AS valid_to, later.step IS NULL AS is_current
FROM company_events e
LEFT JOIN company_events later ON later.company_id = e.company_id AND later.step = e.step + 1
WHERE e.op <> 'd'
