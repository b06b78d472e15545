-- uses: transactions_merge_by_id
SELECT company_id,
    CASE WHEN age > 90 THEN 'over_90' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
        WHEN age > 7 THEN '8-30' WHEN age >= 0 THEN '0-7' WHEN age < 0 THEN 'future'
        ELSE 'undated' END AS age_band,
    count(*) AS open_count, count(*) - count(amount) AS null_amount_count,
    coalesce(sum(amount) FILTER (status = 'pending_payment'), 0) AS pending_amount,
    coalesce(sum(amount) FILTER (status = 'pre_authorized'), 0) AS pre_authorized_amount,
    coalesce(sum(amount), 0) AS open_amount, max(age)::INT AS max_age_days
FROM (SELECT *, DATE '2024-04-11' - created_at AS age FROM transactions_merge_by_id)
WHERE status IN ('pending_payment', 'pre_authorized')
GROUP BY ALL
