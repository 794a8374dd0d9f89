-- uses: call_rows, location_rows, changes
WITH polls AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-15 12:00:00', TIMESTAMP '2024-01-15 15:00:00', INTERVAL 2 MINUTE))
        AS poll_at
),
calls AS MATERIALIZED (
    SELECT DISTINCT poll_at, eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1, esz
    FROM polls JOIN (SELECT * FROM call_rows UNION ALL BY NAME SELECT * FROM changes WHERE src_table = 'agency_event')
        ON ad_ts > strftime(poll_at - INTERVAL 8 MINUTE, '%Y%m%d%H%M%S')
    WHERE change_id IS NULL OR visible_at <= poll_at
    QUALIFY num_1 IS NULL OR change_id IS NOT DISTINCT FROM max(change_id) OVER (PARTITION BY poll_at, eid, num_1, ad_ts)
),
locations AS (
    SELECT DISTINCT poll_at, eid, estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2
    FROM (SELECT DISTINCT poll_at, eid FROM calls)
    JOIN (SELECT * FROM location_rows UNION ALL BY NAME SELECT * FROM changes WHERE src_table = 'common_event')
        USING (eid)
    WHERE change_id IS NULL OR visible_at <= poll_at
    QUALIFY change_id IS NOT DISTINCT FROM max(change_id) OVER (PARTITION BY poll_at, eid)
),
judged AS (
    SELECT *, CASE
        WHEN num_1 IS NULL THEN 'null_key'
        WHEN NOT regexp_matches(ad_ts, '^[0-9]{12}[0-5][0-9]') OR try_strptime(ad_ts[:14], '%Y%m%d%H%M%S') IS NULL
            THEN 'bad_time'
        WHEN rank() OVER (
            PARTITION BY poll_at, eid, num_1, ad_ts ORDER BY udts DESC NULLS LAST, ag_id, tycod, sub_tycod, xdts, esz
        ) > 1 THEN 'superseded'
        WHEN rank() OVER (PARTITION BY poll_at, eid ORDER BY estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2) > 1
            THEN 'spare_location'
    END AS reason
    FROM calls JOIN locations USING (poll_at, eid)
)
SELECT
    eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1, estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz,
    reason, min(poll_at) AS first_poll_at, max(poll_at) AS last_poll_at, count(*) AS poll_count
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
