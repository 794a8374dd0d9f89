-- uses: changes
SELECT ag_id, visible_at AS silent_from, lead(visible_at) OVER (PARTITION BY ag_id ORDER BY visible_at) AS resumed_at
FROM (SELECT DISTINCT ag_id, visible_at FROM changes)
WHERE ag_id IS NOT NULL AND visible_at <= TIMESTAMP '2024-01-15 15:00:00'
QUALIFY coalesce(resumed_at, TIMESTAMP '2024-01-15 15:00:00') > silent_from + INTERVAL 8 MINUTE
