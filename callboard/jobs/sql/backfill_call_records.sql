-- uses: accepted_calls, location_rows, usable_lines, arrivals
WITH locations AS (
    SELECT * FROM location_rows
    QUALIFY row_number() OVER (
        PARTITION BY eid ORDER BY estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2
    ) = 1
),
narratives AS (
    SELECT eid, left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm), 4000) AS comments
    FROM usable_lines GROUP BY eid
),
counts AS (SELECT eid, num_1, ag_id, count(DISTINCT unid) AS unit_count FROM arrivals GROUP BY ALL)
SELECT
    eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1,
    estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz, comments, unit_count
FROM accepted_calls
JOIN locations USING (eid)
LEFT JOIN narratives USING (eid)
LEFT JOIN counts USING (eid, num_1, ag_id)
