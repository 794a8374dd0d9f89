-- uses: addressed_events
SELECT
    own.eid, own.created_at, count(*) AS prior_events,
    last(earlier.eid ORDER BY earlier.created_at, earlier.eid) AS previous_eid,
    min(date_diff('second', earlier.created_at, own.created_at)) AS gap_seconds
FROM addressed_events own JOIN addressed_events earlier ON own.address IS NOT DISTINCT FROM earlier.address
WHERE (earlier.created_at, earlier.eid) < (own.created_at, own.eid)
    AND earlier.created_at >= own.created_at - INTERVAL 2 HOUR
GROUP BY ALL
