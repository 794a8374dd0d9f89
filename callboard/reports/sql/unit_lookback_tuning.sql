-- uses: accepted_calls, arrivals
WITH calls AS (
    SELECT
        eid, num_1, ad_ts, ag_id, lookback_minutes, count(DISTINCT unid) AS units,
        count(DISTINCT unid) FILTER (visible_at <= created_at + to_minutes(lookback_minutes)) AS captured
    FROM (SELECT *, unnest(range(5, 61, 5))::INTEGER AS lookback_minutes FROM accepted_calls)
    JOIN arrivals USING (eid, num_1, ag_id)
    WHERE unid IS NOT NULL
    GROUP BY ALL
)
SELECT
    ag_id, lookback_minutes, sum(units)::BIGINT AS arrivals, sum(captured)::BIGINT AS captured_arrivals,
    count(*) AS call_count, count(*) FILTER (captured = units) AS complete_calls
FROM calls GROUP BY ALL
