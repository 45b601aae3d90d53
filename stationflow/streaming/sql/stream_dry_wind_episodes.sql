-- uses: reports
WITH marked AS (
    SELECT *, observationTime > lag(observationTime) OVER w + INTERVAL 3 HOUR AS starts
    FROM reports
    WHERE relHumidityInPct <= 20 AND windSpeedInKmpH >= 25
    WINDOW w AS (PARTITION BY stationId ORDER BY observationTime)
)
SELECT
    stationId, min(observationTime) AS episode_start, max(observationTime) AS episode_end, count(*) AS observations,
    max(windSpeedInKmpH) AS max_wind, min(relHumidityInPct) AS min_humidity
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY stationId ORDER BY observationTime) AS episode FROM marked)
GROUP BY stationId, episode
