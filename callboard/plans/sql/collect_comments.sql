-- uses: call_rows, usable_lines
SELECT eid, num_1, ad_ts, left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm), 4000) AS comments
FROM call_rows JOIN usable_lines USING (eid)
WHERE ad_ts > '20240115115200'
GROUP BY ALL
