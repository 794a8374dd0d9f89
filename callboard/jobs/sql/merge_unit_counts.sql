-- uses: collect_unit_counts, board_rows
SELECT b.* REPLACE (coalesce(u.unit_count, b.unit_count) AS unit_count)
FROM board_rows b LEFT JOIN collect_unit_counts u USING (eid, num_1, ad_ts, ag_id)
