-- uses: observations
WITH malformed AS (SELECT cell FROM cells WHERE doc IS NULL AND cell <> '')
SELECT
    observationTime, stationId, tempInDegC, windSpeedInKmpH, relHumidityInPct, ingestionDatetime,
    CASE
        WHEN coalesce(stationId, '') = '' THEN 'no_station'
        WHEN observationTime IS NULL THEN 'no_time'
        WHEN elevation IN (SELECT * FROM malformed) OR temperature IN (SELECT * FROM malformed)
            OR wind_speed IN (SELECT * FROM malformed) OR relative_humidity IN (SELECT * FROM malformed) THEN 'bad_cell'
        WHEN tempInDegC NOT BETWEEN -90 AND 60 THEN 'temperature_range'
        WHEN windSpeedInKmpH NOT BETWEEN 0 AND 400 THEN 'wind_range'
        WHEN relHumidityInPct NOT BETWEEN 0 AND 100 THEN 'humidity_range'
        ELSE 'ok'
    END AS verdict
FROM observations
