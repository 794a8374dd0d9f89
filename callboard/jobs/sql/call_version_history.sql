-- uses: call_changes
WITH starts AS (
    SELECT *, xdts IS NOT NULL AS is_closed FROM call_changes
    QUALIFY (ag_id, tycod, sub_tycod, is_closed) IS DISTINCT FROM
        lag((ag_id, tycod, sub_tycod, is_closed)) OVER (PARTITION BY eid, num_1, ad_ts ORDER BY change_id)
)
SELECT
    eid, num_1, ad_ts, (row_number() OVER versions)::INTEGER AS version_no, ag_id, tycod, sub_tycod, is_closed,
    change_id AS from_change_id, lead(change_id) OVER versions AS to_change_id
FROM starts
WINDOW versions AS (PARTITION BY eid, num_1, ad_ts ORDER BY change_id)
