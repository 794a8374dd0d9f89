-- uses: timed_call_rows, call_changes, changes
WITH loads AS (
    FROM (VALUES
        (1, TIMESTAMP '2024-01-15 13:00:00'), (2, TIMESTAMP '2024-01-15 14:00:00'), (3, TIMESTAMP '9999-12-31')
    ) AS loads (load_no, through)
),
calls AS MATERIALIZED (
    SELECT * FROM loads JOIN (SELECT * FROM timed_call_rows UNION ALL BY NAME SELECT * FROM call_changes)
        ON change_id IS NULL OR visible_at <= through
    QUALIFY change_id IS NOT DISTINCT FROM max(change_id) OVER (PARTITION BY load_no, eid, num_1, ad_ts)
),
others AS (
    SELECT * FROM loads JOIN (
        SELECT 'common_event' AS src_table, eid FROM common_event
        UNION ALL SELECT 'evcom', eid FROM evcom
        UNION ALL SELECT 'un_hi', eid FROM un_hi
        UNION ALL BY NAME
        SELECT src_table, eid, change_id, visible_at FROM changes
        WHERE src_table IN ('evcom', 'un_hi') OR src_table = 'common_event' AND eid IS NOT NULL
    ) ON change_id IS NULL OR visible_at <= through
    QUALIFY src_table <> 'common_event'
        OR change_id IS NOT DISTINCT FROM max(change_id) OVER (PARTITION BY load_no, src_table, eid)
),
days AS (SELECT load_no, eid, min(created_at)::DATE AS event_day FROM calls GROUP BY ALL)
SELECT
    load_no, src_table, event_day, count(*) AS row_count, count(DISTINCT eid) AS event_count,
    sum(is_open::INTEGER)::BIGINT AS open_calls
FROM (
    SELECT load_no, 'agency_event' AS src_table, eid, xdts IS NULL AS is_open FROM calls
    UNION ALL SELECT load_no, src_table, eid, NULL FROM others
) LEFT JOIN days USING (load_no, eid)
GROUP BY ALL
