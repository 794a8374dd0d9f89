-- uses: usable_lines
SELECT eid, cdts, lin_grp, lin_ord, comm FROM usable_lines
