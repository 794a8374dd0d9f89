-- uses: timed_unit_rows
WITH runs AS (
    SELECT
        eid, num_1, ag_id, unid,
        min(status_at) FILTER (unit_status = 'DP') AS dispatched_at,
        list(status_at) FILTER (unit_status = 'AR') AS arrived,
        list(status_at) FILTER (unit_status = 'CL') AS cleared
    FROM timed_unit_rows WHERE unid IS NOT NULL GROUP BY ALL
),
arrived AS (
    SELECT *, list_min([t FOR t IN arrived IF t >= coalesce(dispatched_at, t)]) AS arrived_at FROM runs
)
SELECT
    eid, num_1, ag_id, unid, dispatched_at, arrived_at,
    list_min([t FOR t IN cleared IF t >= arrived_at]) AS cleared_at,
    date_diff('second', dispatched_at, arrived_at) AS response_seconds,
    date_diff('second', arrived_at, cleared_at) AS busy_seconds
FROM arrived
