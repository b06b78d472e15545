-- uses: transactions_silver
SELECT count(*) - count(amount) AS null_amount_rows, count(*) AS total_rows
FROM transactions_silver
