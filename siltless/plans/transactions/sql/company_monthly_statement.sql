-- uses: transactions_silver
WITH months AS (
    SELECT company_id, date_trunc('month', created_at)::DATE AS month, count(*) AS tx_count,
        coalesce(sum(amount) FILTER (status = 'paid'), 0) AS paid_amount,
        coalesce(sum(amount) FILTER (
            status IN ('refunded', 'partially_refunded', 'charged_back')), 0) AS reversed_amount,
        coalesce(sum(amount) FILTER (
            status IN ('voided', 'pending_payment', 'expired', 'pre_authorized')), 0)
            AS unpaid_amount,
        coalesce(sum(amount) FILTER (status = 'unknown'), 0) AS unknown_amount
    FROM transactions_silver
    WHERE company_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(paid_amount) OVER (PARTITION BY company_id ORDER BY month) AS paid_to_date
FROM months
