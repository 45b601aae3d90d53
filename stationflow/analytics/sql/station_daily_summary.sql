-- uses: reports
WITH times AS (
    SELECT
        stationId, obs_date, observationTime,
        any_value(tempInDegC ORDER BY ingestionDatetime DESC, tempInDegC DESC) AS degrees,
        any_value(windSpeedInKmpH ORDER BY ingestionDatetime DESC, windSpeedInKmpH DESC) AS wind,
        any_value(relHumidityInPct ORDER BY ingestionDatetime DESC, relHumidityInPct DESC) AS humidity
    FROM reports GROUP BY ALL
)
SELECT
    stationId, obs_date, count(*) AS reports, count(degrees) AS temp_reports,
    min(degrees) AS min_temp, max(degrees) AS max_temp, avg(degrees) AS mean_temp,
    max(wind) AS max_wind, min(humidity) AS min_humidity
FROM times
GROUP BY ALL
