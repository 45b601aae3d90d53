-- uses: observations
SELECT observationTime, stationId, elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct, ingestionDatetime
FROM observations
