-- uses: usable_lines
SELECT regexp_replace(comm, '[0-9]+', '#', 'g') AS shape, count(*) AS line_count FROM usable_lines GROUP BY ALL
