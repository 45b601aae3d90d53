-- uses: sightings
WITH sides AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY id, run_ts ORDER BY name NULLS LAST, countyId NULLS LAST) = 1
),
landed AS (SELECT * FROM sides WHERE run_ts IS NULL),
listed AS (SELECT * FROM sides WHERE run_ts = (SELECT max(run_ts) FROM station_records))
SELECT
    id,
    CASE WHEN landed.id IS NULL THEN 'added' WHEN listed.id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    landed.name AS old_name, listed.name AS new_name, landed.countyId AS old_countyId, listed.countyId AS new_countyId
FROM landed FULL JOIN listed USING (id)
WHERE change_kind <> 'changed' OR old_name IS DISTINCT FROM new_name OR old_countyId IS DISTINCT FROM new_countyId
