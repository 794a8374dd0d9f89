-- uses: timed_call_rows
WITH days AS (SELECT eid, min(created_at)::DATE AS event_day FROM timed_call_rows GROUP BY eid),
stored AS (
    SELECT 'agency_event' AS src_table, eid FROM agency_event
    UNION ALL SELECT 'common_event', eid FROM common_event
    UNION ALL SELECT 'evcom', eid FROM evcom
    UNION ALL SELECT 'un_hi', eid FROM un_hi
)
SELECT src_table, event_day, count(*) AS row_count, count(DISTINCT eid) AS event_count
FROM stored LEFT JOIN days USING (eid)
GROUP BY ALL
