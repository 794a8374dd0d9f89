-- uses: accepted_calls, arrivals
SELECT eid, num_1, ad_ts, ag_id, count(DISTINCT unid) AS unit_count
FROM accepted_calls JOIN arrivals USING (eid, num_1, ag_id)
WHERE visible_at <= created_at + INTERVAL 25 MINUTE
GROUP BY ALL
