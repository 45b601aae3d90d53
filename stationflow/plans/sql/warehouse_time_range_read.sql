-- uses: observations
SELECT observationTime, stationId, elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct, ingestionDatetime
FROM observations
WHERE date_trunc('second', observationTime) BETWEEN '2025-06-29 00:00:00' AND '2025-07-05 23:59:59'
