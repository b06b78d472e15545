-- uses: station_readings
SELECT * EXCLUDE (snapshot_id, feed_id, position), hour(snapshot_ts)::INT AS hr
FROM station_readings
QUALIFY row_number() OVER (
    PARTITION BY dt, hr, station_id, last_reported ORDER BY snapshot_id DESC, position DESC
) = 1
