-- uses: narrative_lines
SELECT * EXCLUDE (hits) FROM narrative_lines WHERE len(hits) = 0
