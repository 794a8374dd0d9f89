-- uses: timed_call_rows, location_rows, usable_lines, arrivals, changes, call_changes, rule_hits_by_text
-- What every poll collects, in two runs: the catch-up has the stored tables, the replay only the feed.
WITH polls AS (
    SELECT
        *,
        strftime(poll_at - INTERVAL 8 MINUTE, '%Y%m%d%H%M%S') AS call_cutoff,
        strftime(poll_at - INTERVAL 25 MINUTE, '%Y%m%d%H%M%S') AS unit_cutoff
    FROM (
        SELECT run, unnest(generate_series(first_poll, last_poll, INTERVAL 2 MINUTE)) AS poll_at
        FROM (VALUES
            ('catch_up', TIMESTAMP '2024-01-15 12:00:00', TIMESTAMP '2024-01-15 15:00:00'),
            ('replay', TIMESTAMP '2024-01-15 12:02:00', TIMESTAMP '2024-01-15 15:00:00')
        ) AS runs (run, first_poll, last_poll)
    )
),
calls AS MATERIALIZED (
    SELECT * EXCLUDE (change_id, visible_at)
    FROM polls JOIN (SELECT * FROM timed_call_rows UNION ALL BY NAME SELECT * FROM call_changes)
        ON ad_ts > unit_cutoff
    WHERE if(change_id IS NULL, run = 'catch_up', visible_at <= poll_at)
    QUALIFY change_id IS NOT DISTINCT FROM max(change_id) OVER (PARTITION BY run, poll_at, eid, num_1, ad_ts)
),
locations AS (
    SELECT run, poll_at, eid, estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2
    FROM (SELECT DISTINCT run, poll_at, eid FROM calls)
    JOIN (SELECT * FROM location_rows UNION ALL BY NAME SELECT * FROM changes WHERE src_table = 'common_event')
        USING (eid)
    WHERE if(change_id IS NULL, run = 'catch_up', visible_at <= poll_at)
    QUALIFY change_id IS NOT DISTINCT FROM max(change_id) OVER (PARTITION BY run, poll_at, eid)
),
lines AS (
    SELECT * FROM usable_lines
    UNION ALL BY NAME
    SELECT eid, cdts, lin_grp, lin_ord, comm, visible_at, change_id
    FROM changes JOIN rule_hits_by_text USING (comm)
    WHERE src_table = 'evcom' AND comm_key = 0 AND len(hits) = 0
),
units AS (
    SELECT * FROM arrivals
    UNION ALL BY NAME
    SELECT eid, num_1, ag_id, unid, visible_at, change_id
    FROM changes WHERE src_table = 'un_hi' AND unit_status = 'AR'
)
SELECT
    'calls' AS stage, run, poll_at, eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1,
    estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz
FROM calls JOIN locations USING (run, poll_at, eid)
WHERE ad_ts > call_cutoff AND num_1 IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run, poll_at, eid, num_1, ad_ts
    ORDER BY udts DESC NULLS LAST, ag_id, tycod, sub_tycod, xdts,
        estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz
) = 1
UNION ALL BY NAME
SELECT
    'comments' AS stage, run, poll_at, eid, num_1, ad_ts,
    left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm), 4000) AS comments
FROM calls JOIN lines USING (eid)
WHERE ad_ts > call_cutoff AND if(change_id IS NULL, run = 'catch_up', visible_at <= poll_at)
GROUP BY ALL
UNION ALL BY NAME
SELECT 'unit_counts' AS stage, run, poll_at, eid, num_1, ad_ts, ag_id, count(DISTINCT unid) AS unit_count
FROM calls JOIN units USING (eid, num_1, ag_id)
WHERE if(change_id IS NULL, run = 'catch_up', visible_at <= poll_at)
GROUP BY ALL
