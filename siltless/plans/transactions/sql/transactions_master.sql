-- uses: transactions_silver, transactions_gold_daily
SELECT * FROM transactions_silver LEFT JOIN transactions_gold_daily USING (name, created_at)
