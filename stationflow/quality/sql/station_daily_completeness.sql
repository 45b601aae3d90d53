-- uses: reports
WITH expected AS (
    SELECT
        stationId,
        unnest((SELECT generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY) FROM observations))::DATE AS obs_date
    FROM (SELECT DISTINCT station_identifier AS stationId FROM landed_stations WHERE station_identifier IS NOT NULL)
)
SELECT
    stationId, obs_date, count(DISTINCT observationTime) AS reports,
    count(DISTINCT hour(observationTime))::INTEGER AS hours_covered
FROM expected LEFT JOIN reports USING (stationId, obs_date)
GROUP BY ALL
