-- uses: changes
SELECT
    c.change_id, c.eid, c.num_1, c.ad_ts, l.change_id AS location_change_id,
    l.estnum, l.edirpre, l.efeanme, l.efeatyp, l.xstreet1, l.xstreet2
FROM changes c
LEFT JOIN (SELECT * FROM changes WHERE src_table = 'common_event') l
    ON l.eid = c.eid
    AND l.visible_at BETWEEN c.visible_at - INTERVAL 8 MINUTE AND c.visible_at + INTERVAL 8 MINUTE
WHERE c.src_table = 'agency_event' AND c.ad_ts > strftime(c.visible_at - INTERVAL 8 MINUTE, '%Y%m%d%H%M%S')
QUALIFY row_number() OVER (PARTITION BY c.change_id ORDER BY l.change_id DESC) = 1
