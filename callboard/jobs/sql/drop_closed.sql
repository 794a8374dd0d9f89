-- uses: board_rows
SELECT * FROM board_rows WHERE xdts IS NULL
