-- uses: reports
SELECT
    stationId,
    max(observationTime) AS last_report,
    any_value(r.tempInDegC ORDER BY observationTime DESC, ingestionDatetime DESC, r.tempInDegC DESC) AS tempInDegC,
    max(observationTime) FILTER (r.tempInDegC IS NOT NULL) AS temp_time,
    any_value(r.windSpeedInKmpH ORDER BY observationTime DESC, ingestionDatetime DESC, r.windSpeedInKmpH DESC)
        AS windSpeedInKmpH,
    max(observationTime) FILTER (r.windSpeedInKmpH IS NOT NULL) AS wind_time,
    any_value(r.relHumidityInPct ORDER BY observationTime DESC, ingestionDatetime DESC, r.relHumidityInPct DESC)
        AS relHumidityInPct,
    max(observationTime) FILTER (r.relHumidityInPct IS NOT NULL) AS humidity_time
FROM reports r
GROUP BY stationId
