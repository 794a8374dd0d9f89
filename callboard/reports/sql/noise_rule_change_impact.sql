-- uses: narrative_lines
WITH lines AS (
    SELECT
        *,
        len(hits) = 0 AS kept_before,
        (len(hits) = 0 OR hits = ['N2']) AND NOT regexp_matches(comm, '[A-Z,]{3,}/') AS kept_after
    FROM narrative_lines WHERE eid IS NOT NULL
)
SELECT
    eid,
    count(*) FILTER (kept_after) - count(*) FILTER (kept_before) AS added_lines,
    left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm) FILTER (kept_before), 4000) AS old_comments,
    left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm) FILTER (kept_after), 4000) AS new_comments
FROM lines
GROUP BY eid
HAVING old_comments IS DISTINCT FROM new_comments
