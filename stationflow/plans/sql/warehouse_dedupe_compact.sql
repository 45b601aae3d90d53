-- uses: observations
SELECT
    observationTime, stationId, elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct,
    min(ingestionDatetime) AS ingestionDatetime, count(*) AS copies
FROM observations
GROUP BY ALL
