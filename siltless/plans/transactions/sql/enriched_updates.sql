-- uses: repaired_records
WITH events AS (
    SELECT record_id, id, company_id, amount, status, coalesce(updated_at, received_at) AS event_time
    FROM repaired_records
    WHERE origin = 'update'
),
matched AS (
    SELECT events.*, change_id, op, after_row
    FROM events LEFT JOIN company_changes AS changes
        ON changes.company_id = events.company_id AND changed_at <= event_time
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY change_id DESC) = 1
)
SELECT record_id, id, matched.company_id, amount, status, event_time, change_id,
    coalesce(op <> 'd', listed.company_id IS NOT NULL) AS is_listed,
    CASE WHEN op IS NULL THEN listed.name WHEN op <> 'd' THEN after_row.name END AS master_name,
    CASE WHEN op IS NULL THEN listed.sector WHEN op <> 'd' THEN after_row.sector END AS sector,
    CASE WHEN op IS NULL THEN listed.territory WHEN op <> 'd' THEN after_row.territory END AS territory
FROM matched LEFT JOIN companies AS listed ON listed.company_id = matched.company_id
