-- uses: station_readings
WITH sightings AS (
    SELECT DISTINCT station_id, snapshot_ts
    FROM station_readings
    WHERE num_bikes_available = 0 AND is_installed IS NOT FALSE
),
marked AS (
    SELECT *,
        snapshot_ts - lag(snapshot_ts) OVER (PARTITION BY station_id ORDER BY snapshot_ts) AS pause
    FROM sightings
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 25 MINUTE)
            OVER (PARTITION BY station_id ORDER BY snapshot_ts) AS session_no
    FROM marked
)
SELECT station_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
    count(*) AS sighting_count
FROM numbered
GROUP BY station_id, session_no
