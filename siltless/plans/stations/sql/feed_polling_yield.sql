-- uses: parsed_snapshots, station_readings
WITH fetched AS (
    SELECT feed_id, fetched_at::DATE AS day, count(*) AS fetches,
        count(*) FILTER (verdict <> 'accepted') AS refused_fetches,
        coalesce(sum(len(stations)) FILTER (verdict = 'accepted'), 0)::BIGINT AS elements
    FROM parsed_snapshots
    GROUP BY ALL
),
kept AS (
    SELECT feed_id, fetched_at::DATE AS day, count(*) AS n,
        count(DISTINCT (station_id, last_reported)) AS different
    FROM station_readings JOIN station_snapshots USING (snapshot_id, feed_id)
    GROUP BY ALL
)
SELECT fetched.*, coalesce(n, 0) AS valid_readings, coalesce(different, 0) AS distinct_readings,
    different / n AS distinct_share
FROM fetched LEFT JOIN kept USING (feed_id, day)
