-- uses: collect_comments, board_rows
SELECT b.* REPLACE (coalesce(c.comments, b.comments) AS comments)
FROM board_rows b LEFT JOIN collect_comments c USING (eid, num_1, ad_ts)
