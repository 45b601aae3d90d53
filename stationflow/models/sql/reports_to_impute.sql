-- The reports that get a predicted humidity.
-- uses: reports
SELECT stationId, observationTime, max(r.tempInDegC) AS tempInDegC, max(relHumidityInPct) AS actual_humidity
FROM reports r
GROUP BY stationId, observationTime
HAVING count(r.tempInDegC) > 0 AND (actual_humidity IS NULL OR observationTime >= '2025-07-08')
