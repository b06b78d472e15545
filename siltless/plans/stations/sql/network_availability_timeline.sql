-- uses: archived_readings
WITH candidates AS (
    SELECT *, date_trunc('hour', last_reported) + to_minutes(10 * unnest(range(13))) AS mark
    FROM archived_readings
)
SELECT mark, count(*) AS station_count,
    sum(num_bikes_available)::BIGINT AS bikes_available,
    sum(num_docks_available)::BIGINT AS docks_available,
    count(*) FILTER (num_bikes_available = 0) AS empty_stations,
    count(*) FILTER (num_docks_available = 0) AS full_stations
FROM candidates
WHERE mark >= last_reported AND mark < valid_until
GROUP BY ALL
