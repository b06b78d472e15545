-- uses: transactions_merge_by_id
SELECT name, created_at,
    count(*) AS tx_count_by_name_day,
    coalesce(sum(amount), 0) AS amount_sum_by_name_day,
    avg(amount) AS amount_avg_by_name_day,
    count(*) FILTER (status = 'paid') AS paid_count_by_name_day
FROM transactions_merge_by_id
GROUP BY ALL
