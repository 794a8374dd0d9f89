-- uses: accepted_calls, arrivals
WITH units AS (
    SELECT
        eid, num_1, ad_ts, ag_id, min(visible_at) AS fired_at,
        row_number() OVER (PARTITION BY eid, num_1, ad_ts ORDER BY min(visible_at)) AS place
    FROM accepted_calls JOIN arrivals USING (eid, num_1, ag_id)
    WHERE unid IS NOT NULL AND visible_at <= created_at + INTERVAL 25 MINUTE
    GROUP BY eid, num_1, ad_ts, ag_id, unid
)
SELECT trigger_id, eid, num_1, ad_ts, fired_at
FROM units JOIN alert_trigger t ON min_units = place
WHERE trigger_kind = 'unit_count' AND (nullif(t.ag_id, '') IS NULL OR t.ag_id = units.ag_id)
