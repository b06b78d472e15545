-- uses: text_records, export_text
SELECT 'name' AS field_name, name AS value, min(batch_id) AS first_batch_id, count(*) AS row_count
FROM text_records ANTI JOIN export_text USING (name)
WHERE origin = 'update' AND NOT contains(name, '0x')
GROUP BY name
UNION ALL
SELECT 'status', status, min(batch_id), count(*)
FROM text_records
WHERE origin = 'update' AND status NOT IN ('paid', 'refunded', 'partially_refunded',
    'charged_back', 'voided', 'pending_payment', 'expired', 'pre_authorized')
GROUP BY status
