-- uses: accepted_calls
SELECT
    poll_at, ag_id, count(*) AS open_calls,
    count(*) FILTER (created_at < poll_at - INTERVAL 2 HOUR) AS overdue_calls
FROM generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-01-15 12:00:00', INTERVAL 2 MINUTE) polls (poll_at)
JOIN accepted_calls ON created_at <= poll_at AND poll_at < if(xdts IS NULL, 'infinity', closed_at)
GROUP BY ALL
