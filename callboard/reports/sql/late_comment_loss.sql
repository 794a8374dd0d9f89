-- uses: accepted_calls, usable_lines
WITH calls AS (
    SELECT
        eid, num_1, ad_ts, ag_id, tycod, count(comm) AS lines,
        count(comm) FILTER (visible_at > created_at + INTERVAL 8 MINUTE) AS late
    FROM accepted_calls LEFT JOIN usable_lines USING (eid) GROUP BY ALL
)
SELECT
    ag_id, tycod, count(*) AS call_count, count(*) FILTER (late > 0) AS calls_with_loss,
    sum(lines)::BIGINT AS line_count, sum(late)::BIGINT AS late_lines,
    late_lines / nullif(line_count, 0) AS late_share
FROM calls GROUP BY ag_id, tycod
