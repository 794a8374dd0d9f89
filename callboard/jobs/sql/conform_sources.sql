WITH declared (src_table, column_names) AS (VALUES
    ('agency_event', ['eid', 'ag_id', 'tycod', 'sub_tycod', 'ad_ts', 'udts', 'xdts', 'num_1', 'esz']),
    ('common_event', ['eid', 'estnum', 'edirpre', 'efeanme', 'efeatyp', 'xstreet1', 'xstreet2']),
    ('evcom', ['eid', 'cdts', 'lin_grp', 'lin_ord', 'comm_key', 'comm', 'visible_at']),
    ('un_hi', ['eid', 'num_1', 'ag_id', 'unid', 'unit_status', 'cdts', 'visible_at'])
),
stored AS (
    SELECT 'agency_event' AS src_table, COLUMNS(*)::VARCHAR FROM agency_event
    UNION ALL BY NAME SELECT 'common_event' AS src_table, COLUMNS(*)::VARCHAR FROM common_event
    UNION ALL BY NAME SELECT 'evcom' AS src_table, COLUMNS(*)::VARCHAR FROM evcom
    UNION ALL BY NAME SELECT 'un_hi' AS src_table, COLUMNS(*)::VARCHAR FROM un_hi
),
cells AS (
    SELECT *, true AS present
    FROM stored UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_table))))
)
SELECT
    src_table,
    column_name,
    count(present) AS row_count,
    count(present) FILTER (cell = '') AS emptied_count,
    count(present) - count(nullif(cell, '')) AS null_count,
    count(DISTINCT nullif(cell, '')) AS distinct_count,
    max(length(nullif(cell, ''))::INTEGER)
        FILTER (column_name NOT IN ('eid', 'esz', 'lin_grp', 'lin_ord', 'comm_key', 'visible_at')) AS max_chars
FROM (SELECT src_table, unnest(column_names) AS column_name FROM declared)
LEFT JOIN cells USING (src_table, column_name)
GROUP BY ALL
