-- uses: parsed_snapshots
WITH pauses AS (
    SELECT feed_id,
        lag(snapshot_ts) OVER (PARTITION BY feed_id ORDER BY snapshot_ts) AS gap_start,
        snapshot_ts AS gap_end
    FROM (SELECT DISTINCT feed_id, snapshot_ts FROM parsed_snapshots WHERE verdict = 'accepted')
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds,
    (
        SELECT count(*) FROM parsed_snapshots s
        WHERE s.feed_id = pauses.feed_id AND verdict <> 'accepted'
            AND fetched_at > gap_start AND fetched_at < gap_end
    ) AS refused_fetches
FROM pauses
WHERE gap_seconds > 900
