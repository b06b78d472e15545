-- uses: transaction_versions
SELECT from_status, status AS to_status, count(*) AS transition_count,
    coalesce(sum(amount), 0) AS amount_sum
FROM (
    SELECT *, lag(status) OVER (PARTITION BY id ORDER BY age) AS from_status
    FROM transaction_versions
)
WHERE origin = 'update'
GROUP BY ALL
