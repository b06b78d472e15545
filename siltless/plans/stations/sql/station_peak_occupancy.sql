-- uses: archived_readings
SELECT station_id,
    count(*) FILTER (is_peak) AS peak_readings,
    count(*) FILTER (NOT is_peak) AS offpeak_readings,
    avg(occupancy) FILTER (is_peak) AS peak_occupancy,
    avg(occupancy) FILTER (NOT is_peak) AS offpeak_occupancy
FROM (
    SELECT *,
        isodow(last_reported) <= 5 AND hour(last_reported) IN (7, 8, 9, 17, 18, 19) AS is_peak
    FROM archived_readings
    WHERE occupancy IS NOT NULL
)
GROUP BY ALL
