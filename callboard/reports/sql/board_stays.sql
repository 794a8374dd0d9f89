-- uses: board_by_poll
WITH numbered AS (
    SELECT *, count(*) FILTER (fate <> 'stays') OVER (
        PARTITION BY eid, num_1, ad_ts ORDER BY poll_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS evictions_before
    FROM board_by_poll WHERE run = 'replay' AND fate <> 'clock'
)
SELECT
    eid, num_1, ad_ts,
    min(poll_at) FILTER (fate = 'stays') AS entered_at,
    min(poll_at) FILTER (fate <> 'stays') AS left_at,
    min(fate) FILTER (fate <> 'stays') AS exit_reason
FROM numbered
GROUP BY eid, num_1, ad_ts, evictions_before
HAVING entered_at IS NOT NULL
