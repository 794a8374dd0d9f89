-- uses: board_rows, refresh_board
WITH readings AS (
    SELECT TIMESTAMP '2024-01-15 11:59:00' AS read_at, TIMESTAMP '2024-01-15 11:58:00' AS poll_at, *
    FROM board_rows
    UNION ALL SELECT TIMESTAMP '2024-01-15 12:01:00', TIMESTAMP '2024-01-15 12:00:00', * FROM refresh_board
    UNION ALL SELECT TIMESTAMP '2024-01-15 12:31:00', TIMESTAMP '2024-01-15 12:00:00', * FROM refresh_board
)
SELECT * FROM readings
WHERE ad_ts IS NULL OR ad_ts[:14] >= strftime(read_at - INTERVAL 2 HOUR, '%Y%m%d%H%M%S')
