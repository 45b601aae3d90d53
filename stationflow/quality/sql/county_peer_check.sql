-- uses: station_hours
SELECT *, median(station_temp) OVER w AS county_median, count(*) OVER w AS peers
FROM station_hours
WINDOW w AS (PARTITION BY countyId, hour_start)
QUALIFY peers >= 3 AND round(abs(station_temp - county_median), 6) > 10
