-- uses: archived_readings
WITH steps AS (
    SELECT station_id, last_reported::DATE AS day,
        last_reported - lag(last_reported) OVER in_order AS pause,
        num_bikes_available::BIGINT - lag(num_bikes_available) OVER in_order AS change
    FROM archived_readings
    WINDOW in_order AS (PARTITION BY station_id ORDER BY last_reported)
)
SELECT station_id, day, count(*) AS step_count,
    sum(greatest(change, 0))::BIGINT AS bikes_in,
    sum(greatest(-change, 0))::BIGINT AS bikes_out,
    bikes_in - bikes_out AS net_change
FROM steps
WHERE pause <= INTERVAL 1 HOUR
GROUP BY station_id, day
