-- Every station of the current listings at its last position.
-- uses: located_elements
SELECT stationId, lon, lat, right(nullif(element ->> '$.properties.county', ''), 6) AS linked_county
FROM located_elements
WHERE NOT is_earlier
QUALIFY row_number() OVER (PARTITION BY stationId ORDER BY run_ts DESC, response_id DESC, pos DESC) = 1
