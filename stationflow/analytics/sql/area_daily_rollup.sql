-- uses: reports, places
WITH station_days AS (
    SELECT stationId, obs_date, min(tempInDegC) AS low, max(tempInDegC) AS high, avg(tempInDegC) AS mean
    FROM reports WHERE tempInDegC IS NOT NULL GROUP BY ALL
)
SELECT obs_date, area_level, area, count(*) AS stations, min(low) AS min_temp, max(high) AS max_temp, avg(mean) AS mean_temp
FROM (
    SELECT
        station_days.*,
        unnest(['county', 'state', 'network']) AS area_level,
        unnest([coalesce(countyId, 'unknown'), coalesce(state, 'unknown'), 'all']) AS area
    FROM station_days LEFT JOIN places USING (stationId)
)
GROUP BY ALL
