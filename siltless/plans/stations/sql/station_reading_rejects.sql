-- uses: typed_elements, station_readings
SELECT snapshot_id, position, station_id,
    CASE
        WHEN station_id IS NULL THEN 'no_station_id'
        WHEN last_reported IS NULL THEN 'no_last_reported'
        WHEN num_bikes_available >= 0 THEN 'bad_docks_available'
        ELSE 'bad_bikes_available'
    END AS reason
FROM typed_elements ANTI JOIN station_readings USING (snapshot_id, position)
