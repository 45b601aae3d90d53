-- uses: elements
SELECT
    response_id,
    pos,
    element ->> '$.properties.stationIdentifier' AS stationIdentifier,
    TRY_CAST((element -> '$.geometry.coordinates[0]')::VARCHAR AS DOUBLE) AS longitude,
    TRY_CAST((element -> '$.geometry.coordinates[1]')::VARCHAR AS DOUBLE) AS latitude
FROM elements
WHERE endpoint = 'station'
