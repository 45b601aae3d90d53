-- The station days that get a forecast, with their previous and actual high.
-- uses: reports
WITH highs AS (SELECT stationId, obs_date, max(tempInDegC) AS high FROM reports GROUP BY ALL)
SELECT a.stationId, a.obs_date + 1 AS forecast_date, a.high AS previous_high, b.high AS actual_high
FROM highs a LEFT JOIN highs b ON b.stationId = a.stationId AND b.obs_date = a.obs_date + 1
WHERE a.high IS NOT NULL AND forecast_date >= '2025-07-08'
