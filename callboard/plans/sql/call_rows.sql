SELECT
    eid,
    nullif(ag_id, '') AS ag_id,
    nullif(tycod, '') AS tycod,
    nullif(sub_tycod, '') AS sub_tycod,
    nullif(ad_ts, '') AS ad_ts,
    nullif(udts, '') AS udts,
    nullif(xdts, '') AS xdts,
    nullif(num_1, '') AS num_1,
    esz
FROM agency_event
