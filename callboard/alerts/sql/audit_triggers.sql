WITH conditions AS (
    SELECT trigger_id, trigger_kind, nullif(ag_id, '') AS watched, CASE
        WHEN trigger_kind = 'location' AND trim(efeanme, ' ') <> ''
            THEN [nullif(upper(trim(part, ' ')), '') FOR part IN [estnum, edirpre, efeanme, efeatyp]]
        WHEN trigger_kind = 'call_type' AND tycod <> '' THEN [tycod, nullif(sub_tycod, '')]
        WHEN trigger_kind = 'unit_count' AND min_units IS NOT NULL THEN [min_units::VARCHAR]
    END AS tested
    FROM alert_trigger
),
compared AS (
    SELECT
        *,
        if(tested IS NULL, NULL, nullif(min(trigger_id) OVER (PARTITION BY trigger_kind, watched, tested), trigger_id))
            AS same_as
    FROM conditions
),
addresses AS (
    SELECT trigger_id, count(DISTINCT nullif(lower(trim(email, ' ')), '')) AS usable
    FROM alert_subscription GROUP BY trigger_id
)
SELECT trigger_id, CASE
    WHEN compared.trigger_id IS NULL THEN 'unknown_trigger'
    WHEN tested IS NULL THEN 'never_matches'
    WHEN coalesce(usable, 0) = 0 THEN 'no_recipient'
    WHEN same_as IS NOT NULL THEN 'duplicate'
END AS finding, same_as, coalesce(usable, 0) AS recipients
FROM compared FULL JOIN addresses USING (trigger_id)
WHERE finding IS NOT NULL
