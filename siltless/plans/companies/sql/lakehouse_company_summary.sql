-- uses: transactions_merge_by_id, current_companies
SELECT coalesce(t.company_id, c.company_id) AS company_id, c.company_id IS NOT NULL AS is_listed,
    c.name, c.sector,
    count(id) AS tx_count,
    count(id) FILTER (status = 'paid') AS paid_count,
    coalesce(sum(amount) FILTER (status = 'paid'), 0) AS paid_amount,
    max(created_at) AS last_created_at
FROM transactions_merge_by_id t FULL JOIN current_companies c ON c.company_id = t.company_id
GROUP BY 1, 2, 3, 4
