-- uses: changes
SELECT
    change_id, visible_at, eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1, esz,
    CASE WHEN regexp_matches(ad_ts, '^[0-9]{12}[0-5][0-9]') AND ad_ts NOT LIKE '0000%'
         THEN try_strptime(ad_ts[:14], '%Y%m%d%H%M%S') END AS created_at
FROM changes
WHERE src_table = 'agency_event' AND eid IS NOT NULL AND num_1 IS NOT NULL AND ad_ts IS NOT NULL
