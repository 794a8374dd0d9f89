-- uses: changes, call_changes
SELECT
    CASE
        WHEN src_table IN ('common_event', 'evcom', 'un_hi') AND eid IS NOT NULL THEN src_table
        WHEN change_id IN (SELECT change_id FROM call_changes WHERE created_at IS NOT NULL) THEN src_table
        ELSE 'quarantine'
    END AS destination,
    time_bucket(INTERVAL 2 MINUTE, visible_at - INTERVAL 1 MICROSECOND) + INTERVAL 2 MINUTE AS poll_at,
    count(*) AS row_count, min(change_id) AS first_change_id, max(change_id) AS last_change_id
FROM changes
GROUP BY destination, poll_at
