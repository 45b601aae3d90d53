-- Every listed station element, of earlier listings too, that has an id and a valid position.
-- uses: elements
WITH earlier AS (
    SELECT
        make_timestamp(epoch_us(run_ts)) AS run_ts,
        response_id,
        CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc,
        CASE WHEN json_exists(doc, '$.features') THEN json_extract(doc, '$.features[*]') ELSE [doc::JSON] END AS items
    FROM earlier_station_responses
),
listed AS (
    SELECT false AS is_earlier, run_ts, response_id, pos, element FROM elements WHERE endpoint = 'station'
    UNION ALL
    SELECT true, run_ts, response_id, generate_subscripts(items, 1) - 1, unnest(items) FROM earlier
)
SELECT
    *,
    element ->> '$.properties.stationIdentifier' AS stationId,
    TRY_CAST((element -> '$.geometry.coordinates[0]')::VARCHAR AS DOUBLE) AS lon,
    TRY_CAST((element -> '$.geometry.coordinates[1]')::VARCHAR AS DOUBLE) AS lat
FROM listed
WHERE json_type(element, '$.properties.stationIdentifier') = 'VARCHAR' AND stationId <> ''
    AND abs(lon) <= 180 AND abs(lat) <= 90
