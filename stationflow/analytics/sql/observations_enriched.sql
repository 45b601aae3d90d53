-- uses: observations, places
SELECT
    observationTime, stationId, tempInDegC, windSpeedInKmpH, relHumidityInPct,
    stationName, countyId, countyName, state, forecastOfficeId, officeName
FROM observations LEFT JOIN places USING (stationId)
