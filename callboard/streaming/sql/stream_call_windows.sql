-- uses: call_changes
SELECT window_end, esz, count(DISTINCT (eid, num_1, ad_ts)) AS call_count, count(DISTINCT eid) AS event_count
FROM (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, created_at) + to_minutes(unnest([2, 4, 6, 8])) AS window_end
    FROM call_changes
    WHERE esz IS NOT NULL AND visible_at BETWEEN created_at AND created_at + INTERVAL 8 MINUTE
)
GROUP BY ALL
