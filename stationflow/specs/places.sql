-- One row per landed station id, with the smallest value of each attribute along its links.
SELECT stationId, stationName, countyId, countyName, state, forecastOfficeId, officeName
FROM (
    SELECT station_identifier AS stationId, min(name) AS stationName, min(right(county, 6)) AS countyId
    FROM landed_stations GROUP BY ALL
)
LEFT JOIN (
    SELECT id AS countyId, min(name) AS countyName, min(state) AS state, min(right(forecast_office, 3)) AS forecastOfficeId
    FROM landed_counties GROUP BY ALL
) USING (countyId)
LEFT JOIN (SELECT id AS forecastOfficeId, min(name) AS officeName FROM landed_offices GROUP BY ALL) USING (forecastOfficeId)
