-- uses: call_rows, location_rows, usable_lines, arrivals
WITH polls (poll_at, call_cutoff, unit_cutoff) AS (VALUES
    (TIMESTAMP '2024-01-15 11:58:00', '20240115115000', '20240115113300'),
    (TIMESTAMP '2024-01-15 12:00:00', '20240115115200', '20240115113500')
),
calls AS (SELECT DISTINCT * FROM polls JOIN call_rows ON ad_ts > call_cutoff JOIN location_rows USING (eid)),
comments AS (
    SELECT DISTINCT poll_at, eid, num_1, ad_ts
    FROM polls JOIN call_rows ON ad_ts > call_cutoff SEMI JOIN usable_lines USING (eid)
),
unit_counts AS (
    SELECT DISTINCT poll_at, eid, num_1, ag_id, ad_ts
    FROM polls JOIN call_rows ON ad_ts > unit_cutoff SEMI JOIN arrivals USING (eid, num_1, ag_id)
),
staged AS (
    SELECT poll_at, 'calls' AS stage, eid FROM calls
    UNION ALL SELECT poll_at, 'comments', eid FROM comments
    UNION ALL SELECT poll_at, 'unit_counts', eid FROM unit_counts
)
SELECT
    poll_at, stage, count(eid) AS staged_rows, count(DISTINCT eid) AS staged_events,
    0::BIGINT AS rows_after_reset
FROM (SELECT poll_at, unnest(['calls', 'comments', 'unit_counts']) AS stage FROM polls)
LEFT JOIN staged USING (poll_at, stage)
GROUP BY ALL
