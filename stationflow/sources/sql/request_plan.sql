WITH wanted (endpoint, request_key, template) AS (
    SELECT 'county', right(county, 6), 'zones/county/{}' FROM landed_stations
    UNION SELECT 'office', right(forecast_office, 3), 'offices/{}' FROM landed_counties
    UNION SELECT 'observation', station_identifier, 'stations/{}/observations' FROM landed_stations
),
params (endpoint, start_param, end_param, limit_param, file_day) AS (
    VALUES ('observation', '2025-07-13T00:00:00Z', '2025-07-13T23:59:59Z', 100, '20250713')
)
SELECT
    endpoint, request_key, 'https://api.example.test/' || format(template, request_key) AS url,
    start_param, end_param, limit_param, file_day
FROM wanted LEFT JOIN params USING (endpoint)
WHERE request_key <> ''
