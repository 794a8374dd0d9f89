-- uses: merge_calls, collect_comments, collect_unit_counts
SELECT b.* REPLACE (
    coalesce(c.comments, b.comments) AS comments, coalesce(u.unit_count, b.unit_count) AS unit_count
)
FROM merge_calls b
LEFT JOIN collect_comments c USING (eid, num_1, ad_ts)
LEFT JOIN collect_unit_counts u USING (eid, num_1, ad_ts, ag_id)
WHERE xdts IS NULL AND (ad_ts IS NULL OR ad_ts[:14] >= '20240115100000')
