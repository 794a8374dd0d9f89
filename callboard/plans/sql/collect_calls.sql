-- uses: call_rows, location_rows
SELECT DISTINCT
    eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1,
    estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz
FROM call_rows JOIN location_rows USING (eid)
WHERE ad_ts > '20240115115200'
