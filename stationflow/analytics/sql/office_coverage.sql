-- uses: observations
WITH members AS (
    SELECT DISTINCT o.id AS forecastOfficeId, c.id AS countyId, s.station_identifier AS stationId
    FROM landed_offices o
    LEFT JOIN landed_counties c ON right(c.forecast_office, 3) = o.id
    LEFT JOIN landed_stations s ON right(s.county, 6) = c.id
    WHERE o.id IS NOT NULL
)
SELECT *
FROM (SELECT forecastOfficeId, count(DISTINCT countyId) AS counties, count(DISTINCT stationId) AS stations FROM members GROUP BY ALL)
JOIN (
    SELECT
        forecastOfficeId, count(DISTINCT o.stationId) AS reporting_stations, count(o.stationId) AS observations,
        max(observationTime) AS latest_observation
    FROM (SELECT DISTINCT forecastOfficeId, stationId FROM members) m
    LEFT JOIN observations o ON o.stationId = m.stationId
    GROUP BY ALL
) USING (forecastOfficeId)
