-- uses: call_rows
SELECT DISTINCT evcom.eid, named.eid AS named_eid, opening
FROM evcom
JOIN (SELECT eid, num_1, unnest(['Linked to call ', 'Duplicate of call ']) AS opening FROM call_rows) named
    ON comm = opening || num_1
WHERE comm_key = 1 AND evcom.eid <> named.eid AND evcom.eid IN (SELECT eid FROM agency_event)
