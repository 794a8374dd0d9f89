-- uses: accepted_calls
WITH tried AS (
    SELECT *, created_at + to_minutes(retention_minutes) AS evicted_at
    FROM (SELECT *, unnest(range(30, 361, 30))::INTEGER AS retention_minutes FROM accepted_calls)
    WHERE closed_at >= created_at OR xdts IS NULL
)
SELECT
    tycod, retention_minutes, count(xdts) AS closed_calls, count(*) FILTER (xdts IS NULL) AS open_calls,
    count(*) FILTER (evicted_at < coalesce(closed_at, TIMESTAMP '2024-01-15 12:00:00')) AS cut_short,
    coalesce(sum(date_diff('second', closed_at, evicted_at))
        FILTER (closed_at > created_at + INTERVAL 8 MINUTE AND closed_at < evicted_at), 0)::BIGINT AS lingering_seconds
FROM tried GROUP BY ALL
