-- Each reading once, from its latest day, with its occupancy and the end of its validity.
SELECT *,
    if(num_bikes_available::BIGINT + num_docks_available > 0,
        num_bikes_available / (num_bikes_available::BIGINT + num_docks_available), NULL)
        AS occupancy,
    least(
        lead(last_reported) OVER (PARTITION BY station_id ORDER BY last_reported),
        last_reported + INTERVAL 1 HOUR
    ) AS valid_until
FROM (
    SELECT * FROM station_archive
    QUALIFY dt = max(dt) OVER (PARTITION BY station_id, last_reported)
)
