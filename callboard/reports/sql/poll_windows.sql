-- uses: accepted_calls
WITH candidates AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, created_at) + to_minutes(unnest(range(0, 30, 2))) AS poll_at
    FROM (SELECT *, unnest([8, 25]) AS lookback_minutes FROM accepted_calls)
),
readings AS (
    SELECT *, poll_at = min(poll_at) OVER (PARTITION BY eid, num_1, ad_ts, lookback_minutes) AS is_new
    FROM candidates
    WHERE poll_at > created_at AND ad_ts > strftime(poll_at - to_minutes(lookback_minutes), '%Y%m%d%H%M%S')
)
SELECT lookback_minutes, poll_at, ag_id, count(*) AS call_count, count(*) FILTER (is_new) AS new_calls
FROM readings GROUP BY ALL
