-- uses: parsed_snapshots
SELECT snapshot_id, last_updated, len(stations)::INT AS station_count, verdict
FROM parsed_snapshots
