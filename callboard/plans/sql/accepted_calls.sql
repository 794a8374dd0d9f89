-- uses: timed_call_rows
SELECT * FROM timed_call_rows
WHERE eid IS NOT NULL AND num_1 IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY eid, num_1, ad_ts ORDER BY udts DESC NULLS LAST, ag_id, tycod, sub_tycod, xdts, esz
) = 1
