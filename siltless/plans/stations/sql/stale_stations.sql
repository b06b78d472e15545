SELECT dt, station_id, count(*) AS row_count,
    count(*) FILTER (lag_seconds > 3600) AS stale_rows,
    max(lag_seconds) AS max_lag_seconds,
    min(last_reported) FILTER (lag_seconds > 3600) AS silent_since
FROM (SELECT *, date_sub('second', last_reported, snapshot_ts) AS lag_seconds FROM station_archive)
GROUP BY ALL
HAVING stale_rows > 0
