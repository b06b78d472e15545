-- uses: station_elements, station_fields
WITH converted AS (
    SELECT snapshot_id, position, field_name AS f,
        if(kind IN ('VARCHAR', 'BIGINT', 'UBIGINT'), text, NULL) AS identifier,
        CASE
            WHEN kind = 'BOOLEAN' THEN (text = 'true')::BIGINT
            WHEN kind = 'DOUBLE' THEN try_cast(trunc(try_cast(text AS DOUBLE)) AS BIGINT)
            WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS BIGINT)
        END AS whole,
        try_cast(whole AS INT) AS amount,
        try_cast(whole AS TINYINT) <> 0 AS small_flag,
        CASE
            WHEN kind = 'BOOLEAN' THEN text = 'true'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(text AS DOUBLE) <> 0
        END AS flag,
        if(whole BETWEEN -62135596800 AND 253402300799, whole, NULL) AS seconds
    FROM station_fields
),
objects AS (
    SELECT snapshot_id, position,
        max(identifier) FILTER (f = 'station_id') AS station_id,
        max(amount) FILTER (f = 'num_bikes_available') AS num_bikes_available,
        max(amount) FILTER (f = 'num_bikes_disabled') AS num_bikes_disabled,
        max(amount) FILTER (f = 'num_docks_available') AS num_docks_available,
        max(amount) FILTER (f = 'num_docks_disabled') AS num_docks_disabled,
        max(small_flag) FILTER (f = 'is_installed') AS is_installed,
        max(small_flag) FILTER (f = 'is_renting') AS is_renting,
        max(small_flag) FILTER (f = 'is_returning') AS is_returning,
        max(flag) FILTER (f = 'is_charging') AS is_charging,
        max(flag) FILTER (f = 'eightd_has_available_keys') AS eightd_has_available_keys,
        make_timestamp(1000000 * max(seconds) FILTER (f = 'last_reported')) AS last_reported
    FROM converted
    GROUP BY ALL
)
SELECT snapshot_id, feed_id, position, objects.* EXCLUDE (snapshot_id, position), snapshot_ts,
    snapshot_ts::DATE::TEXT AS dt
FROM station_elements LEFT JOIN objects USING (snapshot_id, position)
