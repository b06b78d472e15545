-- uses: station_readings
SELECT * EXCLUDE (snapshot_id, feed_id, position), snapshot_id
FROM station_readings
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY last_reported DESC, snapshot_id DESC, position DESC
) = 1
