-- uses: event_ties
WITH RECURSIVE edges AS (SELECT eid AS a, named_eid AS b FROM event_ties UNION SELECT named_eid, eid FROM event_ties),
reach AS (
    SELECT DISTINCT eid, eid AS reached FROM agency_event WHERE eid IS NOT NULL
    UNION
    SELECT eid, b FROM reach JOIN edges ON a = reached
)
SELECT eid, min(reached) AS incident_id, count(*) AS event_count FROM reach GROUP BY eid
