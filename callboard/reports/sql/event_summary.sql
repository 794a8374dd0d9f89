-- uses: accepted_calls, arrivals, usable_lines
WITH events AS (
    SELECT
        eid, count(*) AS call_count, count(*) FILTER (xdts IS NULL) AS open_calls,
        count(DISTINCT ag_id) AS agency_count, min(c.created_at) AS created_at,
        first(ag_id ORDER BY c.created_at, ag_id) AS first_ag_id
    FROM accepted_calls c GROUP BY eid
),
units AS (
    SELECT DISTINCT eid, ag_id, unid FROM arrivals JOIN accepted_calls USING (eid, num_1, ag_id)
    WHERE unid IS NOT NULL
)
SELECT
    *,
    (SELECT count(*) FROM units WHERE units.eid = events.eid) AS arrived_units,
    (SELECT count(*) FROM usable_lines WHERE usable_lines.eid = events.eid) AS line_count
FROM events
