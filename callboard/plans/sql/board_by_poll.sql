-- uses: collected_by_poll, board_rows
-- The polls of both runs, one after the other. Each row is on the board after the merges of its poll
-- and has a fate: 'stays', 'closed' or 'expired'. A 'clock' row keeps a run going while its board is empty.
WITH RECURSIVE collected AS MATERIALIZED (SELECT * FROM collected_by_poll),
boards AS (
    SELECT * FROM (
        SELECT 'catch_up' AS run, TIMESTAMP '2024-01-15 11:58:00' AS poll_at, *, 'stays' AS fate FROM board_rows
        UNION ALL BY NAME
        SELECT *, 'clock' AS fate FROM (VALUES
            ('catch_up', TIMESTAMP '2024-01-15 11:58:00'), ('replay', TIMESTAMP '2024-01-15 12:00:00')
        ) AS starts (run, poll_at)
    )
    UNION ALL
    SELECT * FROM (
        WITH carried AS (
            SELECT * REPLACE (poll_at + INTERVAL 2 MINUTE AS poll_at) FROM boards
            WHERE hour(boards.poll_at) < 15
        ),
        board AS (SELECT * EXCLUDE (fate) FROM carried WHERE fate = 'stays'),
        clocks AS (SELECT * FROM carried WHERE fate = 'clock'),
        due AS (SELECT * FROM collected SEMI JOIN clocks USING (run, poll_at)),
        calls AS (SELECT * EXCLUDE (stage, comments, unit_count) FROM due WHERE stage = 'calls'),
        merged AS (
            SELECT calls.*, comments, unit_count FROM calls LEFT JOIN board USING (run, eid, num_1, ad_ts)
            UNION ALL
            SELECT * FROM board ANTI JOIN calls USING (run, eid, num_1, ad_ts)
        )
        SELECT
            b.* REPLACE (
                coalesce(c.comments, b.comments) AS comments, coalesce(u.unit_count, b.unit_count) AS unit_count
            ),
            CASE
                WHEN b.xdts IS NOT NULL THEN 'closed'
                WHEN b.ad_ts[:14] < strftime(b.poll_at - INTERVAL 2 HOUR, '%Y%m%d%H%M%S') THEN 'expired'
                ELSE 'stays'
            END
        FROM merged b
        LEFT JOIN (SELECT * FROM due WHERE stage = 'comments') c USING (run, eid, num_1, ad_ts)
        LEFT JOIN (SELECT * FROM due WHERE stage = 'unit_counts') u
            ON u.run = b.run AND u.eid = b.eid AND u.num_1 = b.num_1 AND u.ad_ts = b.ad_ts AND u.ag_id = b.ag_id
        UNION ALL
        SELECT * FROM clocks
    )
)
SELECT * FROM boards
