-- uses: reports, places
WITH points AS (
    SELECT stationId, obs_date, max(e.reading) / 1000 AS km, avg(t.reading) AS degrees
    FROM reports
    JOIN cells e ON e.cell = elevation AND e.unitCode = 'unit:m' AND e.reading IS NOT NULL
    JOIN cells t ON t.cell = temperature AND t.unitCode = 'unit:degC' AND t.reading IS NOT NULL
    GROUP BY ALL
)
SELECT
    state, obs_date, count(*) AS stations,
    regr_slope(degrees, km) AS deg_per_km, regr_intercept(degrees, km) AS sea_level_temp
FROM points JOIN places USING (stationId)
WHERE state IS NOT NULL
GROUP BY state, obs_date
HAVING stations >= 3 AND count(DISTINCT km) >= 2
