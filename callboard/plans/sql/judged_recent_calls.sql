-- uses: collect_calls, timed_call_rows
SELECT *, CASE
    WHEN eid IS NULL OR num_1 IS NULL OR ad_ts IS NULL THEN 'null_key'
    WHEN ad_ts NOT IN (SELECT ad_ts FROM timed_call_rows WHERE created_at IS NOT NULL) THEN 'bad_time'
    WHEN row_number() OVER (
        PARTITION BY eid, num_1, ad_ts
        ORDER BY udts DESC NULLS LAST, ag_id, tycod, sub_tycod, xdts,
            estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz
    ) > 1 THEN 'superseded'
END AS reason
FROM collect_calls
