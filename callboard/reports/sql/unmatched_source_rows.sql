-- uses: call_rows, unit_rows
SELECT problem, eid, count(*) AS row_count FROM (
    SELECT 'call_without_location' AS problem, eid FROM agency_event ANTI JOIN common_event USING (eid)
    UNION ALL SELECT 'location_without_call', eid FROM common_event ANTI JOIN agency_event USING (eid)
    UNION ALL SELECT 'comment_without_call', eid FROM evcom ANTI JOIN agency_event USING (eid)
    UNION ALL SELECT 'unit_without_call', eid FROM unit_rows ANTI JOIN call_rows USING (eid, num_1, ag_id)
) GROUP BY ALL
