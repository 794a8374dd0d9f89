-- uses: usable_lines
SELECT
    eid,
    row_number() OVER lines AS line_no,
    (sum(length(comm) + 1) OVER lines - length(comm))::BIGINT AS start_char,
    comm
FROM usable_lines
WHERE eid IS NOT NULL
WINDOW lines AS (PARTITION BY eid ORDER BY cdts, lin_grp, lin_ord, comm ROWS UNBOUNDED PRECEDING)
