-- uses: accepted_calls, usable_lines
SELECT
    eid, num_1, ad_ts, count(*) AS line_count,
    left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm), 4000) AS comments
FROM accepted_calls JOIN usable_lines USING (eid)
WHERE visible_at <= created_at + INTERVAL 8 MINUTE
GROUP BY ALL
