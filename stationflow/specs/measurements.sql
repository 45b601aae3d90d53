-- One row per landed observation and well-formed cell.
-- uses: observations
SELECT stationId, observationTime, quantity, unitCode, qualityControl, reading
FROM (
    SELECT
        stationId,
        observationTime,
        unnest(['elevation', 'temperature', 'wind_speed', 'relative_humidity']) AS quantity,
        unnest([elevation, temperature, wind_speed, relative_humidity]) AS cell
    FROM observations
)
JOIN cells USING (cell)
WHERE doc IS NOT NULL
