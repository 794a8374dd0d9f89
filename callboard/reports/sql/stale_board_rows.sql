-- uses: board_rows, accepted_calls
SELECT
    eid, num_1, ad_ts,
    CASE
        WHEN c.created_at IS NULL THEN 'no_source'
        WHEN c.xdts IS NOT NULL THEN 'closed'
        WHEN c.ag_id IS DISTINCT FROM b.ag_id THEN 'handed_over'
        WHEN c.tycod IS DISTINCT FROM b.tycod OR c.sub_tycod IS DISTINCT FROM b.sub_tycod THEN 'retyped'
    END AS finding,
    b.ag_id AS board_ag_id, c.ag_id AS source_ag_id, c.xdts AS source_xdts
FROM board_rows b LEFT JOIN accepted_calls c USING (eid, num_1, ad_ts)
WHERE b.xdts IS NULL AND finding IS NOT NULL
