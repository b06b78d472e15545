-- uses: transactions_master
SELECT DISTINCT name, created_at, amount_sum_by_name_day, paid_count_by_name_day
FROM transactions_master
ORDER BY round(amount_sum_by_name_day, 2) DESC NULLS LAST, name NULLS LAST, created_at NULLS LAST
LIMIT 10
