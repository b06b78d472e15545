-- uses: transactions_gold_daily
SELECT * FROM transactions_gold_daily
ORDER BY round(amount_sum_by_name_day, 2) DESC, name NULLS LAST, created_at NULLS LAST
LIMIT 10
