-- uses: trigger_matches
WITH new_matches AS (
    SELECT * EXCLUDE (origin) FROM trigger_matches WHERE origin = 'refreshed'
    EXCEPT
    SELECT * EXCLUDE (origin) FROM trigger_matches WHERE origin = 'stored'
),
subscriptions AS (SELECT trigger_id, lower(trim(email, ' ')) AS email FROM alert_subscription)
SELECT email, eid, num_1, ad_ts, count(DISTINCT trigger_id) AS trigger_count, min(trigger_id) AS first_trigger_id
FROM new_matches JOIN subscriptions USING (trigger_id)
WHERE email <> ''
GROUP BY ALL
