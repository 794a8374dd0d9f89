-- uses: unit_rows
SELECT
    *,
    CASE WHEN regexp_matches(cdts, '^[0-9]{12}[0-5][0-9]') AND cdts NOT LIKE '0000%'
         THEN try_strptime(cdts[:14], '%Y%m%d%H%M%S') END AS status_at
FROM unit_rows
WHERE eid IS NOT NULL AND num_1 IS NOT NULL AND ag_id IS NOT NULL AND status_at IS NOT NULL
