-- uses: timed_call_rows
SELECT * EXCLUDE (created_at, updated_at, closed_at), CASE
    WHEN eid IS NULL OR num_1 IS NULL OR ad_ts IS NULL THEN 'null_key'
    WHEN created_at IS NULL THEN 'bad_time'
    WHEN row_number() OVER (
        PARTITION BY eid, num_1, ad_ts ORDER BY udts DESC NULLS LAST, ag_id, tycod, sub_tycod, xdts, esz
    ) > 1 THEN 'superseded'
    ELSE 'accepted'
END AS verdict
FROM (SELECT *, count(*) AS copies FROM timed_call_rows GROUP BY ALL)
