-- uses: sightings
SELECT id, name, countyId, min(seen_at) OVER (PARTITION BY id) AS first_seen, seen_at AS last_seen
FROM sightings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_at DESC, name NULLS LAST, countyId NULLS LAST) = 1
