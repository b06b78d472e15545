-- uses: transactions_bronze, company_name_lookups
WITH pairs AS (
    SELECT b.*,
        if(contains(b.name, '0x'), NULL, b.name) AS good_name,
        if(regexp_full_match(b.company_id, '[0-9a-fA-F]{40}'), b.company_id, NULL) AS good_company
    FROM transactions_bronze b
    WHERE regexp_full_match(id, '[0-9a-fA-F]{40}')
),
cells AS (
    SELECT
        unnest(['id', 'name', 'company_id', 'amount', 'status', 'created_at', 'paid_at'])
            AS column_name,
        unnest([id, name, company_id, amount::TEXT, status, created_at::TEXT, paid_at::TEXT])
            AS typed,
        unnest([
            id,
            coalesce(good_name, names.partner),
            coalesce(good_company, ids.partner),
            if(amount >= 0 AND amount < 1e9, amount::TEXT, NULL),
            if(status IN ('paid', 'refunded', 'partially_refunded', 'charged_back', 'voided',
                'pending_payment', 'expired', 'pre_authorized'), status, 'unknown'),
            created_at::TEXT,
            if(status IN ('voided', 'pending_payment', 'expired', 'pre_authorized')
                OR paid_at < created_at, NULL, paid_at::TEXT)
        ]) AS clean,
        true AS is_cell
    FROM pairs
    LEFT JOIN company_name_lookups names
        ON names.direction = 'company_to_name' AND names.lookup_key = good_company
    LEFT JOIN company_name_lookups ids
        ON ids.direction = 'name_to_company' AND ids.lookup_key = good_name
)
SELECT column_name,
    count(is_cell) FILTER (typed = clean) AS unchanged,
    count(is_cell) FILTER (typed IS NULL AND clean IS NULL) AS still_null,
    count(is_cell) FILTER (typed IS NULL AND clean IS NOT NULL) AS filled,
    count(is_cell) FILTER (typed IS NOT NULL AND clean IS NULL) AS nulled,
    count(is_cell) FILTER (typed <> clean) AS replaced
FROM (SELECT column_name FROM (DESCRIBE raw_transactions)) LEFT JOIN cells USING (column_name)
GROUP BY ALL
