-- uses: addressed_events
WITH watched AS (
    SELECT [nullif(upper(trim(part, ' ')), '') FOR part IN [estnum, edirpre, efeanme, efeatyp]] AS address
    FROM alert_trigger WHERE trigger_kind = 'location'
)
SELECT
    e.address[1] AS estnum, e.address[2] AS edirpre, e.address[3] AS efeanme, e.address[4] AS efeatyp,
    count(*) AS event_count, count(DISTINCT created_at::DATE) AS active_days, max(created_at) AS last_event_at
FROM addressed_events e ANTI JOIN watched ON e.address IS NOT DISTINCT FROM watched.address
GROUP BY ALL
HAVING active_days >= 3
