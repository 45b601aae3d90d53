-- uses: sightings
WITH counted AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY name NULLS LAST, countyId NULLS LAST) = 1
),
changes AS (
    SELECT * FROM counted
    WINDOW w AS (PARTITION BY id ORDER BY seen_at)
    QUALIFY row_number() OVER w = 1
        OR name IS DISTINCT FROM lag(name) OVER w
        OR countyId IS DISTINCT FROM lag(countyId) OVER w
)
SELECT id, seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY id ORDER BY seen_at) AS valid_to, name, countyId
FROM changes
