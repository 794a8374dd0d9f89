-- uses: validate_calls, location_rows
WITH recent AS (SELECT * FROM validate_calls WHERE ad_ts > '20240115115200'),
locations AS (
    SELECT *, row_number() OVER (
        PARTITION BY eid ORDER BY estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2
    ) AS place
    FROM (SELECT DISTINCT * FROM location_rows SEMI JOIN recent USING (eid))
)
SELECT
    eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1,
    estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz,
    if(verdict = 'accepted', 'spare_location', verdict) AS reason
FROM recent JOIN locations USING (eid)
WHERE place > 1 OR verdict <> 'accepted'
