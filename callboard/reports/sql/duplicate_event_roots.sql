-- uses: event_ties
WITH RECURSIVE parents AS (
    SELECT eid, min(named_eid) AS parent_eid FROM event_ties WHERE opening = 'Duplicate of call ' GROUP BY eid
),
rooted AS (
    SELECT eid, parent_eid AS root_eid, 1 AS hops FROM parents WHERE parent_eid NOT IN (SELECT eid FROM parents)
    UNION ALL
    SELECT parents.eid, root_eid, hops + 1 FROM rooted JOIN parents ON parent_eid = rooted.eid
)
SELECT * FROM parents LEFT JOIN rooted USING (eid)
