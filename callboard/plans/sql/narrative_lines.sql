-- uses: rule_hits_by_text
SELECT eid, nullif(cdts, '') AS cdts, lin_grp, lin_ord, comm, visible_at, hits
FROM evcom JOIN rule_hits_by_text USING (comm)
WHERE comm_key = 0
