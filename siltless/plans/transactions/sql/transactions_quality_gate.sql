-- uses: validated_records
SELECT batch_id,
    count(*) AS row_count,
    count(*) - count(id) AS bad_id,
    count(*) - count(name) AS bad_name,
    count(*) - count(company_id) AS bad_company_id,
    count(*) - count(amount) AS bad_amount,
    count(*) FILTER (status = 'unknown') AS bad_status,
    count(*) - count(created_at) AS bad_created_at,
    10 * greatest(bad_id, bad_name, bad_company_id, bad_amount, bad_status, bad_created_at)
        <= row_count AS passed
FROM validated_records
WHERE origin = 'update'
GROUP BY batch_id
