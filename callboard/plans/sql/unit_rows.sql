SELECT
    eid,
    nullif(num_1, '') AS num_1,
    nullif(ag_id, '') AS ag_id,
    nullif(unid, '') AS unid,
    nullif(unit_status, '') AS unit_status,
    nullif(cdts, '') AS cdts,
    visible_at
FROM un_hi
