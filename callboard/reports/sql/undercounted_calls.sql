-- uses: board_rows, arrivals
SELECT
    eid, num_1, ad_ts, ag_id, coalesce(max(unit_count), 0) AS board_units, count(DISTINCT unid) AS arrived_units
FROM board_rows JOIN arrivals USING (eid, num_1, ag_id)
WHERE xdts IS NULL
GROUP BY ALL
HAVING board_units < arrived_units
