-- uses: export_text
SELECT status, count(*) AS row_count,
    coalesce(status, '') IN ('paid', 'refunded', 'partially_refunded', 'charged_back', 'voided',
        'pending_payment', 'expired', 'pre_authorized') AS is_valid
FROM export_text
GROUP BY status
