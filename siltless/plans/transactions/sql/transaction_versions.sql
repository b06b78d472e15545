-- uses: repaired_records
-- Each id's one winning exported row and all its updates, numbered from oldest to newest.
WITH versions AS (
    SELECT * FROM repaired_records
    QUALIFY origin = 'update' OR row_number() OVER (
        PARTITION BY origin, id
        ORDER BY created_at DESC NULLS LAST, paid_at DESC NULLS LAST, status DESC,
            amount DESC NULLS LAST, name DESC NULLS LAST, company_id DESC NULLS LAST
    ) = 1
)
SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY origin, updated_at NULLS FIRST, record_id) AS age
FROM versions
