-- uses: validated_records
WITH grid AS (
    SELECT batch_id, count(*) AS batch_rows,
        unnest(['paid', 'refunded', 'partially_refunded', 'charged_back', 'voided',
            'pending_payment', 'expired', 'pre_authorized', 'unknown']) AS status
    FROM transaction_updates
    GROUP BY batch_id
),
counts AS (SELECT batch_id, status, count(*) AS n FROM validated_records GROUP BY ALL),
history AS (
    SELECT batch_id, status, batch_rows, coalesce(n, 0) AS row_count,
        sum(coalesce(n, 0)) OVER earlier AS status_before,
        sum(batch_rows) OVER earlier AS rows_before
    FROM grid LEFT JOIN counts USING (batch_id, status)
    WINDOW earlier AS (
        PARTITION BY status ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT batch_id, status, row_count,
    row_count / batch_rows AS batch_share,
    status_before / rows_before AS baseline_share,
    coalesce(
        20 * abs(row_count * rows_before - status_before * batch_rows) > batch_rows * rows_before,
        false
    ) AS drifted
FROM history
