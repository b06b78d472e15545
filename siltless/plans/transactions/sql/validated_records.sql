-- uses: typed_records
SELECT * REPLACE (
    CASE WHEN regexp_full_match(id, '[0-9a-fA-F]{40}') THEN id END AS id,
    CASE WHEN NOT contains(name, '0x') THEN name END AS name,
    CASE WHEN regexp_full_match(company_id, '[0-9a-fA-F]{40}') THEN company_id END AS company_id,
    CASE WHEN amount >= 0 AND amount < 1e9 THEN amount END AS amount,
    CASE WHEN status IN ('paid', 'refunded', 'partially_refunded', 'charged_back', 'voided',
        'pending_payment', 'expired', 'pre_authorized') THEN status ELSE 'unknown' END AS status,
    CASE WHEN status IN ('voided', 'pending_payment', 'expired', 'pre_authorized')
        OR paid_at < created_at THEN NULL ELSE paid_at END AS paid_at
)
FROM typed_records
