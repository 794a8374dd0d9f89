-- uses: arrivals
SELECT ag_id, log_day, count(*) AS arrival_rows, count(DISTINCT unit) AS units
FROM (SELECT *, visible_at::DATE AS log_day, (ag_id, unid) AS unit FROM arrivals)
WHERE ag_id IS NOT NULL AND unid IS NOT NULL
GROUP BY CUBE (ag_id, log_day)
HAVING arrival_rows > 0
