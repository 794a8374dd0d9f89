-- uses: board_rows, refresh_board, backfill_call_records
-- The matches of the stored board, of the refreshed board and of the whole archive.
WITH calls AS (
    SELECT *, [nullif(upper(trim(part, ' ')), '') FOR part IN [estnum, edirpre, efeanme, efeatyp]] AS address
    FROM (
        SELECT 'stored' AS origin, * FROM board_rows WHERE xdts IS NULL
        UNION ALL SELECT 'refreshed', * FROM refresh_board
        UNION ALL SELECT 'archive', * FROM backfill_call_records
    )
),
triggers AS (
    SELECT *, [nullif(upper(trim(part, ' ')), '') FOR part IN [estnum, edirpre, efeanme, efeatyp]] AS address
    FROM alert_trigger
),
pairs AS (
    SELECT c, t FROM calls c JOIN triggers t ON c.address IS NOT DISTINCT FROM t.address
    WHERE trigger_kind = 'location' AND t.address[3] IS NOT NULL
    UNION ALL
    SELECT c, t FROM calls c JOIN triggers t ON c.tycod = t.tycod
    WHERE trigger_kind = 'call_type' AND (nullif(t.sub_tycod, '') IS NULL OR t.sub_tycod = c.sub_tycod)
    UNION ALL
    SELECT c, t FROM calls c JOIN triggers t ON c.unit_count >= t.min_units WHERE trigger_kind = 'unit_count'
)
SELECT DISTINCT c.origin, t.trigger_id, t.trigger_kind, c.eid, c.num_1, c.ad_ts
FROM pairs
WHERE nullif(t.ag_id, '') IS NULL OR t.ag_id = c.ag_id
