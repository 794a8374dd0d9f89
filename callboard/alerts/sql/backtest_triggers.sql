-- uses: trigger_matches
WITH matches AS (
    SELECT *, count(*) OVER (PARTITION BY trigger_id, created_on) AS calls_that_day
    FROM (SELECT *, try_strptime(ad_ts[:8], '%Y%m%d')::DATE AS created_on FROM trigger_matches)
    WHERE origin = 'archive'
)
SELECT
    trigger_id, count(eid) AS matched_calls, count(DISTINCT eid) AS matched_events,
    count(DISTINCT created_on) AS active_days,
    first(created_on ORDER BY calls_that_day DESC, created_on) AS busiest_day,
    coalesce(max(calls_that_day), 0) AS busiest_day_calls
FROM alert_trigger LEFT JOIN matches USING (trigger_id)
GROUP BY trigger_id
