-- uses: accepted_calls, location_rows
WITH locations AS (
    SELECT eid, [nullif(upper(trim(part, ' ')), '') FOR part IN [estnum, edirpre, efeanme, efeatyp]] AS address
    FROM location_rows
    QUALIFY row_number() OVER (PARTITION BY eid ORDER BY estnum, edirpre, efeanme, efeatyp) = 1
)
SELECT eid, address, min(created_at) AS created_at
FROM accepted_calls JOIN locations USING (eid)
WHERE address[1] IS NOT NULL AND address[3] IS NOT NULL
GROUP BY ALL
