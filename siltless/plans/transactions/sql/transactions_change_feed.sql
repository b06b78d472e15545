-- uses: transaction_versions
WITH touched AS (SELECT DISTINCT id, received_at::DATE AS version_date FROM transaction_versions),
states AS (
    SELECT id, version_date,
        arg_max(struct_pack(id, name, company_id, amount, status, created_at, paid_at), age) AS now
    FROM touched JOIN transaction_versions USING (id)
    WHERE origin = 'export' OR received_at::DATE <= version_date
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(now) OVER (PARTITION BY id ORDER BY version_date NULLS FIRST) AS earlier
    FROM states
    QUALIFY version_date IS NOT NULL AND earlier IS DISTINCT FROM now
)
SELECT version_date, if(earlier IS NULL, 'insert', 'update_after') AS change_type, now.* FROM steps
UNION ALL
SELECT version_date, 'update_before', earlier.* FROM steps WHERE earlier IS NOT NULL
