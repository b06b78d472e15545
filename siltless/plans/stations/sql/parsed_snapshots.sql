WITH documents AS (
    SELECT * EXCLUDE (payload),
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM station_snapshots
),
parts AS (
    SELECT *,
        CASE WHEN json_type(body, '$.last_updated') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.last_updated' AS BIGINT) END AS feed_time,
        CASE WHEN json_type(body, '$.data.stations') = 'ARRAY'
            THEN json_extract(body, '$.data.stations[*]') ELSE [] END AS stations
    FROM documents
)
SELECT snapshot_id, feed_id, fetched_at, stations,
    if(feed_time BETWEEN -62135596800 AND 253402300799, feed_time, NULL) AS last_updated,
    make_timestamp(last_updated * 1000000) AS snapshot_ts,
    CASE
        WHEN body IS NULL THEN 'unreadable'
        WHEN len(stations) = 0 THEN 'no_stations'
        WHEN last_updated IS NULL THEN 'no_time'
        ELSE 'accepted'
    END AS verdict
FROM parts
