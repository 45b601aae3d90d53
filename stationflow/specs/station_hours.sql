-- The mean temperature of each station with a county in each clock hour.
-- uses: reports, places
SELECT stationId, date_trunc('hour', observationTime) AS hour_start, countyId, avg(tempInDegC) AS station_temp
FROM reports JOIN places USING (stationId)
WHERE tempInDegC IS NOT NULL AND countyId IS NOT NULL
GROUP BY ALL
