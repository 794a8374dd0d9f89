-- uses: call_changes, changes
WITH calls AS (
    SELECT eid, num_1, ad_ts, min(visible_at) AS first_visible_at FROM call_changes
    WHERE created_at > TIMESTAMP '2024-01-15 12:00:00' AND created_at <= TIMESTAMP '2024-01-15 14:30:00'
    GROUP BY ALL
),
locations AS (
    SELECT eid, min(visible_at) AS located_at FROM (
        SELECT eid, visible_at FROM changes WHERE src_table = 'common_event'
        UNION ALL SELECT eid, TIMESTAMP '-infinity' FROM common_event
    ) GROUP BY eid
),
tried AS (
    SELECT *, greatest(first_visible_at, located_at) AS ready_at, unnest(range(2, 31, 2))::INTEGER AS lookback_minutes
    FROM calls JOIN locations USING (eid)
),
merged AS (
    SELECT lookback_minutes, len([
        poll_at
        FOR poll_at IN generate_series(TIMESTAMP '2024-01-15 12:00', TIMESTAMP '2024-01-15 15:00', INTERVAL 2 MINUTE)
        IF poll_at >= ready_at AND ad_ts > strftime(poll_at - to_minutes(lookback_minutes), '%Y%m%d%H%M%S')
    ]) AS polls
    FROM tried
)
SELECT
    lookback_minutes, count(*) AS call_count, count(*) FILTER (polls = 0) AS missed_calls,
    sum(polls)::BIGINT AS merges
FROM merged GROUP BY ALL
