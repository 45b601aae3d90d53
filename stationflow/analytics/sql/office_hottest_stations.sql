-- uses: reports, places
WITH highs AS (
    SELECT stationId, obs_date, tempInDegC AS max_temp, observationTime AS reached_at
    FROM reports
    WHERE tempInDegC IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stationId, obs_date ORDER BY tempInDegC DESC, observationTime) = 1
)
SELECT
    forecastOfficeId, obs_date,
    row_number() OVER (PARTITION BY forecastOfficeId, obs_date ORDER BY max_temp DESC, stationId)::INTEGER AS place,
    stationId, max_temp, reached_at
FROM highs JOIN places USING (stationId)
WHERE forecastOfficeId IS NOT NULL
QUALIFY place <= 3
