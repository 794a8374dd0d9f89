-- uses: call_rows
SELECT
    *,
    CASE WHEN regexp_matches(ad_ts, '^[0-9]{12}[0-5][0-9]') AND ad_ts NOT LIKE '0000%'
         THEN try_strptime(ad_ts[:14], '%Y%m%d%H%M%S') END AS created_at,
    CASE WHEN regexp_matches(udts, '^[0-9]{12}[0-5][0-9]') AND udts NOT LIKE '0000%'
         THEN try_strptime(udts[:14], '%Y%m%d%H%M%S') END AS updated_at,
    CASE WHEN regexp_matches(xdts, '^[0-9]{12}[0-5][0-9]') AND xdts NOT LIKE '0000%'
         THEN try_strptime(xdts[:14], '%Y%m%d%H%M%S') END AS closed_at
FROM call_rows
