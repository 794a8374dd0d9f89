-- uses: timed_call_rows
SELECT
    eid, num_1, ad_ts, created_at, updated_at, closed_at,
    date_diff('second', created_at, TIMESTAMP '2024-01-15 12:00:00') AS age_seconds,
    coalesce(ad_ts > '20240115115200', false) AS in_call_lookback,
    coalesce(ad_ts > '20240115113500', false) AS in_unit_lookback,
    coalesce(ad_ts[:14] < '20240115100000', false) AS expired
FROM timed_call_rows
