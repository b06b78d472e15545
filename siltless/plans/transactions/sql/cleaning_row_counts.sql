-- uses: transactions_silver
SELECT rows_in, rows_out, rows_in - rows_out AS rows_discarded
FROM (
    SELECT (SELECT count(*) FROM raw_transactions) AS rows_in, count(*) AS rows_out
    FROM transactions_silver
)
