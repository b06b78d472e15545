-- uses: transactions_silver
SELECT *, year(created_at)::INT AS year, month(created_at)::INT AS month,
    day(created_at)::INT AS day
FROM transactions_silver
