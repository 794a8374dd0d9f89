-- uses: ordered_comment_lines
SELECT
    eid, count(*) AS line_count, max(end_char) AS full_chars,
    count(*) FILTER (end_char <= 4000) AS whole_lines,
    arg_min(comm, line_no) FILTER (end_char > 4000) AS first_cut_line
FROM (SELECT *, start_char + length(comm) - 1 AS end_char FROM ordered_comment_lines)
GROUP BY eid
HAVING full_chars > 4000
