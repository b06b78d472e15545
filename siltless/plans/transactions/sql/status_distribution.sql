-- uses: transactions_silver
SELECT status, count(*) AS n FROM transactions_silver GROUP BY ALL ORDER BY n DESC, status
