-- uses: archived_readings
WITH states AS (
    SELECT station_id, last_reported,
        CASE
            WHEN is_installed IS FALSE OR is_renting IS FALSE THEN 'offline'
            WHEN num_bikes_available = 0 THEN 'empty'
            WHEN num_docks_available = 0 THEN 'full'
            ELSE 'normal'
        END AS state,
        row_number() OVER (PARTITION BY station_id ORDER BY last_reported) AS step
    FROM archived_readings
),
runs AS (
    SELECT station_id, state, min(last_reported) AS started_at, max(step) AS last_step,
        count(*) AS reading_count
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY station_id, state ORDER BY step) AS island
        FROM states
    )
    WHERE state <> 'normal'
    GROUP BY station_id, state, island
)
SELECT runs.station_id, started_at, later.last_reported AS ended_at, runs.state, reading_count
FROM runs
LEFT JOIN states later ON later.station_id = runs.station_id AND later.step = last_step + 1
