-- uses: accepted_calls, timed_unit_rows
SELECT eid, num_1, ad_ts, tycod, min(date_diff('second', created_at, status_at)) AS wait
FROM accepted_calls JOIN timed_unit_rows USING (eid, num_1, ag_id)
WHERE unit_status = 'AR' AND status_at >= created_at
GROUP BY ALL
