-- uses: station_history
SELECT * FROM station_history
UNION ALL
SELECT * FROM station_archive ANTI JOIN station_history USING (dt, station_id, last_reported)
