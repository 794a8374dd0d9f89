-- uses: board_rows, refresh_board
WITH sets AS (
    SELECT
        side, eid, num_1, ad_ts, count(*) AS row_count,
        list_sort(list(DISTINCT COLUMNS(* EXCLUDE (side, eid, num_1, ad_ts))))
    FROM (SELECT 'before' AS side, * FROM board_rows UNION ALL SELECT 'after', * FROM refresh_board)
    GROUP BY side, eid, num_1, ad_ts
),
compared AS (
    SELECT
        eid, num_1, ad_ts,
        nullif(concat_ws(
            ',',
            if(count(DISTINCT ag_id) > 1, 'ag_id', NULL),
            if(count(DISTINCT tycod) > 1, 'tycod', NULL),
            if(count(DISTINCT sub_tycod) > 1, 'sub_tycod', NULL),
            if(count(DISTINCT udts) > 1, 'udts', NULL),
            if(count(DISTINCT xdts) > 1, 'xdts', NULL),
            if(count(DISTINCT estnum) > 1, 'estnum', NULL),
            if(count(DISTINCT edirpre) > 1, 'edirpre', NULL),
            if(count(DISTINCT efeanme) > 1, 'efeanme', NULL),
            if(count(DISTINCT efeatyp) > 1, 'efeatyp', NULL),
            if(count(DISTINCT xstreet1) > 1, 'xstreet1', NULL),
            if(count(DISTINCT xstreet2) > 1, 'xstreet2', NULL),
            if(count(DISTINCT esz) > 1, 'esz', NULL),
            if(count(DISTINCT comments) > 1, 'comments', NULL),
            if(count(DISTINCT unit_count) > 1, 'unit_count', NULL)
        ), '') AS changed_columns,
        max(if(side = 'before', row_count, 0)) AS rows_before,
        max(if(side = 'after', row_count, 0)) AS rows_after
    FROM sets GROUP BY eid, num_1, ad_ts
)
SELECT
    eid, num_1, ad_ts,
    CASE WHEN rows_before = 0 THEN 'inserted' WHEN rows_after = 0 THEN 'removed' ELSE 'updated' END AS change_kind,
    changed_columns, rows_before, rows_after
FROM compared
WHERE rows_before = 0 OR rows_after = 0 OR changed_columns IS NOT NULL
