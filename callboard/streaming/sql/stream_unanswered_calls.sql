-- uses: changes, call_changes
WITH judged AS (
    SELECT *, created_at + INTERVAL 25 MINUTE AS deadline_at
    FROM call_changes
    WHERE created_at > TIMESTAMP '2024-01-15 12:00:00'
        AND deadline_at BETWEEN visible_at AND TIMESTAMP '2024-01-15 15:00:00'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY eid, num_1, ad_ts)
)
SELECT eid, num_1, ad_ts, ag_id, tycod, deadline_at
FROM judged
WHERE xdts IS NULL AND NOT EXISTS (
    SELECT 1 FROM changes u
    WHERE u.src_table = 'un_hi' AND u.unit_status = 'AR'
        AND u.eid = judged.eid AND u.num_1 = judged.num_1 AND u.visible_at <= deadline_at
)
