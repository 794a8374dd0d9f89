-- uses: trigger_matches
SELECT * EXCLUDE (origin) FROM trigger_matches WHERE origin = 'stored'
