-- uses: accepted_calls, call_changes, usable_lines, arrivals, changes, rule_hits_by_text
WITH calls AS MATERIALIZED (
    SELECT eid, num_1, ad_ts, ag_id, created_at
    FROM (
        SELECT * FROM accepted_calls
        UNION ALL BY NAME
        SELECT * FROM call_changes WHERE visible_at <= created_at + INTERVAL 25 MINUTE
    )
    QUALIFY row_number() OVER (PARTITION BY eid, num_1, ad_ts ORDER BY change_id DESC NULLS LAST) = 1
),
narratives AS (
    SELECT
        eid, num_1, ad_ts, count(*) AS line_count,
        left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm), 4000) AS comments
    FROM calls JOIN (
        SELECT eid, cdts, lin_grp, lin_ord, comm, visible_at FROM usable_lines
        UNION ALL
        SELECT eid, cdts, lin_grp, lin_ord, comm, visible_at FROM changes JOIN rule_hits_by_text USING (comm)
        WHERE src_table = 'evcom' AND comm_key = 0 AND len(hits) = 0
    ) USING (eid)
    WHERE visible_at <= created_at + INTERVAL 8 MINUTE
    GROUP BY ALL
),
counts AS (
    SELECT eid, num_1, ad_ts, count(DISTINCT unid) AS unit_count
    FROM calls JOIN (
        SELECT eid, num_1, ag_id, unid, visible_at FROM arrivals
        UNION ALL
        SELECT eid, num_1, ag_id, unid, visible_at FROM changes WHERE src_table = 'un_hi' AND unit_status = 'AR'
    ) USING (eid, num_1, ag_id)
    WHERE visible_at <= created_at + INTERVAL 25 MINUTE
    GROUP BY ALL
)
SELECT eid, num_1, ad_ts, ag_id, coalesce(line_count, 0) AS line_count, comments, unit_count
FROM calls LEFT JOIN narratives USING (eid, num_1, ad_ts) LEFT JOIN counts USING (eid, num_1, ad_ts)
