-- uses: station_readings
SELECT * EXCLUDE (snapshot_id, feed_id, position)
FROM station_readings
QUALIFY row_number() OVER (
    PARTITION BY dt, station_id, last_reported ORDER BY snapshot_id DESC, position DESC
) = 1
