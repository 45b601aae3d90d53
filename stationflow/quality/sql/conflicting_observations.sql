-- uses: reports
SELECT
    stationId, observationTime,
    count(DISTINCT [elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct]) AS versions,
    count(*) AS landed_rows, min(tempInDegC) AS min_temp, max(tempInDegC) AS max_temp,
    min(ingestionDatetime) AS first_landed, max(ingestionDatetime) AS last_landed
FROM reports
GROUP BY stationId, observationTime
HAVING versions > 1
