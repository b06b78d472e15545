-- uses: parsed_snapshots
SELECT snapshot_id, feed_id, snapshot_ts, unnest(range(len(stations)))::INT AS position,
    unnest(stations) AS station
FROM parsed_snapshots
WHERE verdict = 'accepted'
