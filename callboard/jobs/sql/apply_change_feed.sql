-- uses: call_rows, call_changes
SELECT *, NULL::BIGINT AS change_id FROM call_rows ANTI JOIN call_changes USING (eid, num_1, ad_ts)
UNION ALL
SELECT eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1, esz, change_id
FROM call_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY eid, num_1, ad_ts)
