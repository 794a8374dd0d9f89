-- uses: call_rows, arrivals
SELECT eid, num_1, ag_id, ad_ts, count(DISTINCT unid) AS unit_count
FROM call_rows JOIN arrivals USING (eid, num_1, ag_id)
WHERE ad_ts > '20240115113500'
GROUP BY ALL
