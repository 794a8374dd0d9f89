-- uses: changes
WITH delays AS (
    SELECT
        *,
        if(src_table = 'agency_event', udts, cdts) AS stamp,
        CASE WHEN regexp_matches(stamp, '^[0-9]{12}[0-5][0-9]') AND stamp NOT LIKE '0000%'
             THEN try_strptime(stamp[:14], '%Y%m%d%H%M%S') END AS written_at,
        ceil(date_diff('microsecond', written_at, visible_at) / 1e6)::BIGINT AS delay
    FROM changes WHERE src_table IN ('agency_event', 'evcom', 'un_hi')
)
SELECT
    src_table,
    time_bucket(INTERVAL 2 MINUTE, visible_at - INTERVAL 1 MICROSECOND) + INTERVAL 2 MINUTE AS poll_at,
    count(*) AS change_count, count(*) FILTER (delay > 480) AS late_changes,
    avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM delays GROUP BY ALL
