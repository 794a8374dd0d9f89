-- uses: timed_unit_rows
WITH runs AS (
    SELECT
        eid, num_1, ag_id, unid,
        min(status_at) FILTER (unit_status = 'AR') AS came,
        list(status_at) FILTER (unit_status IN ('TR', 'CL')) AS departures
    FROM timed_unit_rows WHERE unid IS NOT NULL GROUP BY ALL HAVING came IS NOT NULL
),
visits AS (SELECT *, list_min([t FOR t IN departures IF t > came]) AS went FROM runs),
crowds AS (
    SELECT eid, num_1, ag_id, own.unid, own.came, count(*) AS on_scene
    FROM visits own JOIN visits other USING (eid, num_1, ag_id)
    WHERE other.came <= own.came AND own.came < coalesce(other.went, 'infinity')
    GROUP BY ALL
)
SELECT
    eid, num_1, ag_id, count(*) AS arrived_units, max(on_scene) AS peak_units,
    first(came ORDER BY on_scene DESC, came) AS peak_at
FROM crowds GROUP BY ALL
