-- uses: call_changes, changes
WITH calls AS (
    SELECT eid, num_1, ad_ts, created_at, min(visible_at) AS first_visible_at
    FROM call_changes WHERE created_at > TIMESTAMP '2024-01-15 12:00:00' GROUP BY ALL
),
polled AS (
    SELECT eid, num_1, ad_ts, max(poll_at) AS last_poll_at, first_visible_at
    FROM (
        SELECT *, time_bucket(INTERVAL 2 MINUTE, created_at) + to_minutes(unnest(range(0, 12, 2))) AS poll_at
        FROM calls
    )
    WHERE ad_ts > strftime(poll_at - INTERVAL 8 MINUTE, '%Y%m%d%H%M%S')
    GROUP BY ALL
),
located AS (SELECT eid, min(visible_at) AS located_at FROM changes WHERE src_table = 'common_event' GROUP BY eid)
SELECT polled.*, CASE
    WHEN first_visible_at > last_poll_at THEN 'late_call'
    WHEN eid IN (SELECT eid FROM common_event) THEN NULL
    WHEN located_at IS NULL THEN 'no_location'
    WHEN located_at > last_poll_at THEN 'late_location'
END AS reason
FROM polled LEFT JOIN located USING (eid)
WHERE last_poll_at <= TIMESTAMP '2024-01-15 15:00:00' AND reason IS NOT NULL
