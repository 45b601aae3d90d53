-- uses: station_hours
WITH RECURSIVE estimates AS (
    SELECT 0 AS iteration, *, 0::DOUBLE AS shift FROM station_hours
    UNION ALL
    SELECT iteration + 1, stationId, hour_start, countyId, station_temp, avg(station_temp - county_level) OVER (PARTITION BY stationId)
    FROM (
        SELECT *, avg(station_temp - shift) OVER (PARTITION BY countyId, hour_start) AS county_level
        FROM estimates
        WHERE iteration < 10
    )
)
SELECT stationId, countyId, count(*) AS station_hours, any_value(shift) AS temp_offset
FROM estimates
WHERE iteration = 10
GROUP BY ALL
