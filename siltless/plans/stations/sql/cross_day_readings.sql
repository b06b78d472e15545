SELECT station_id, last_reported, count(DISTINCT dt) AS day_count, min(dt) AS first_dt,
    max(dt) AS last_dt, max(snapshot_ts) AS last_seen,
    count(DISTINCT (num_bikes_available, num_docks_available)) > 1 AS counts_differ
FROM station_archive
GROUP BY ALL
HAVING day_count > 1
