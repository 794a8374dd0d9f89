-- uses: board_rows
SELECT * FROM board_rows WHERE ad_ts IS NULL OR ad_ts[:14] >= '20240115100000'
