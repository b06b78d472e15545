-- uses: station_readings, station_history_upsert
SELECT dt,
    (SELECT count(*) FROM station_archive a WHERE a.dt = r.dt) AS existing_rows,
    count(*) AS new_rows,
    (SELECT count(*) FROM station_history_upsert u WHERE u.dt = r.dt) AS merged_rows
FROM station_readings r
GROUP BY dt
