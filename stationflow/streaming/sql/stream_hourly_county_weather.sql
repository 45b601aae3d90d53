-- uses: reports, places
SELECT
    countyId, date_trunc('hour', observationTime) AS hour_start, count(*) AS observations,
    min(tempInDegC) AS min_temp, max(tempInDegC) AS max_temp, avg(tempInDegC) AS mean_temp,
    max(windSpeedInKmpH) AS max_wind
FROM reports JOIN places USING (stationId)
WHERE countyId IS NOT NULL
GROUP BY ALL
