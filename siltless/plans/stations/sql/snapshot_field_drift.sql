-- uses: station_fields
SELECT feed_id, field_name,
    CASE
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string'
        ELSE coalesce(lower(kind), 'null')
    END AS json_type,
    count(*) AS occurrences, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
    field_name IN ('station_id', 'num_bikes_available', 'num_bikes_disabled', 'num_docks_available',
        'num_docks_disabled', 'is_installed', 'is_renting', 'is_returning', 'is_charging',
        'eightd_has_available_keys', 'last_reported') AS is_known
FROM station_fields
GROUP BY ALL
