-- uses: accepted_calls, arrivals
WITH calls AS (
    SELECT eid, num_1, ad_ts, ag_id, tycod, sub_tycod, count(DISTINCT unid) AS units
    FROM accepted_calls LEFT JOIN arrivals USING (eid, num_1, ag_id) GROUP BY ALL
)
SELECT
    (3 - grouping(ag_id) - grouping(tycod) - grouping(sub_tycod))::INTEGER AS depth, ag_id, tycod, sub_tycod,
    count(*) AS call_count, count(DISTINCT eid) AS event_count, avg(units) AS mean_units, max(units) AS max_units
FROM calls
GROUP BY ROLLUP (ag_id, tycod, sub_tycod)
HAVING call_count > 0
