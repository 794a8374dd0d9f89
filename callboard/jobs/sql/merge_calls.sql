-- uses: judged_recent_calls, board_rows
WITH kept AS (SELECT * EXCLUDE (reason) FROM judged_recent_calls WHERE reason IS NULL)
SELECT kept.*, comments, unit_count FROM kept LEFT JOIN board_rows USING (eid, num_1, ad_ts)
UNION ALL
SELECT * FROM board_rows ANTI JOIN kept USING (eid, num_1, ad_ts)
