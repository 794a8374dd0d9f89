-- uses: board_by_poll, collected_by_poll
WITH fates AS (
    SELECT
        poll_at,
        count(*) FILTER (fate <> 'clock') AS merged_rows,
        count(*) FILTER (fate = 'closed') AS closed_calls,
        count(*) FILTER (fate = 'expired') AS expired_calls,
        count(*) FILTER (fate = 'stays') AS board_rows
    FROM board_by_poll WHERE run = 'replay' GROUP BY poll_at
),
merges AS (
    SELECT poll_at, count(*) AS calls FROM collected_by_poll
    WHERE run = 'replay' AND stage = 'calls' GROUP BY poll_at
)
SELECT
    poll_at,
    coalesce(calls, 0) AS merged_calls,
    merged_rows - lag(board_rows) OVER (ORDER BY poll_at) AS inserted_calls,
    closed_calls, expired_calls, board_rows
FROM fates LEFT JOIN merges USING (poll_at)
QUALIFY inserted_calls IS NOT NULL
