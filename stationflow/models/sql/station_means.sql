-- The stations that are clustered, with their means.
-- uses: reports
SELECT
    stationId, avg(tempInDegC) AS mean_temp, avg(windSpeedInKmpH) AS mean_wind, avg(relHumidityInPct) AS mean_humidity
FROM reports
GROUP BY stationId
HAVING mean_temp + mean_wind + mean_humidity IS NOT NULL
