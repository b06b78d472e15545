-- uses: station_readings
WITH last_copies AS (
    SELECT * FROM station_readings
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, station_id, last_reported ORDER BY snapshot_id DESC, position DESC
    ) = 1
)
SELECT feed_id, date_trunc('hour', last_reported) AS hour_start,
    count(*) AS reading_count,
    count(DISTINCT station_id) AS station_count,
    sum(num_bikes_available)::BIGINT AS bikes_sum,
    sum(num_docks_available)::BIGINT AS docks_sum,
    bikes_sum / nullif(bikes_sum + docks_sum, 0) AS occupancy
FROM last_copies
GROUP BY 1, 2
