-- uses: board_by_poll
SELECT * EXCLUDE (run, poll_at, fate) FROM board_by_poll
WHERE run = 'catch_up' AND poll_at = TIMESTAMP '2024-01-15 13:00:00' AND fate = 'stays'
