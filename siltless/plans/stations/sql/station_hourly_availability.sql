-- uses: archived_readings
WITH hours AS (
    SELECT *, date_trunc('hour', last_reported) + to_hours(unnest([0, 1])) AS hour_start
    FROM archived_readings
),
pieces AS (
    SELECT *,
        date_diff('microsecond', greatest(last_reported, hour_start),
            least(valid_until, hour_start + INTERVAL 1 HOUR)) / 1e6 AS seconds
    FROM hours
)
SELECT station_id, hour_start, sum(seconds) AS covered_seconds,
    sum(if(num_bikes_available = 0, seconds, 0)) AS empty_seconds,
    sum(if(num_docks_available = 0, seconds, 0)) AS full_seconds,
    sum(seconds * num_bikes_available) / sum(seconds) AS mean_bikes
FROM pieces
WHERE seconds > 0
GROUP BY ALL
