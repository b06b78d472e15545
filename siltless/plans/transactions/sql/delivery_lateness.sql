-- uses: validated_records
WITH changes AS (
    SELECT *, (received_at::DATE - updated_at::DATE)::INT AS age,
        min(batch_id) OVER (
            PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_id DESC
        ) < batch_id AS overtaken,
        min(batch_id) OVER (PARTITION BY id, updated_at) < batch_id AS time_was_known
    FROM validated_records
    WHERE id IS NOT NULL AND origin = 'update'
)
SELECT batch_id, count(*) AS change_count, count(*) FILTER (updated_at IS NULL) AS undated_count,
    count(*) FILTER (age > 1) AS late_count, count(*) FILTER (overtaken) AS overtaken_count,
    count(*) FILTER (time_was_known AND NOT overtaken) AS tied_count, max(age) AS max_age_days
FROM changes
GROUP BY ALL
