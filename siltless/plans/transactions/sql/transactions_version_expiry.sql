-- uses: transaction_versions
WITH kept AS (
    SELECT DISTINCT received_at::DATE AS version_date
    FROM transaction_updates
    ORDER BY version_date DESC
    LIMIT 3
),
states AS (
    SELECT *
    FROM kept LEFT JOIN transaction_versions
        ON coalesce(received_at::DATE, '-infinity') <= version_date
    QUALIFY row_number() OVER (PARTITION BY version_date, id ORDER BY age DESC) = 1
)
SELECT version_date, count(id) AS row_count, count(record_id) AS updated_rows,
    coalesce(sum(amount), 0) AS amount_sum
FROM states
GROUP BY ALL
