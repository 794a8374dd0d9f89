-- uses: narrative_lines
SELECT
    rule_id, count(hits) AS matched_lines, count(*) FILTER (len(hits) = 1) AS sole_lines,
    count(DISTINCT eid) AS event_count,
    count(hits) / (SELECT nullif(count(*), 0) FROM narrative_lines) AS line_share
FROM (SELECT 'N' || unnest(range(1, 10)) AS rule_id)
LEFT JOIN (SELECT eid, hits, unnest(hits) AS rule_id FROM narrative_lines) USING (rule_id)
GROUP BY rule_id
