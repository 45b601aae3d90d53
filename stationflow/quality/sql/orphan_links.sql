WITH links (link, missing_id) AS (
    SELECT 'observation_station', regexp_extract(station, '[^/]*$') FROM landed_observations
    UNION ALL SELECT 'station_county', right(county, 6) FROM landed_stations
    UNION ALL SELECT 'county_office', right(forecast_office, 3) FROM landed_counties
),
targets (link, missing_id) AS (
    SELECT 'observation_station', station_identifier FROM landed_stations
    UNION ALL SELECT 'station_county', id FROM landed_counties
    UNION ALL SELECT 'county_office', id FROM landed_offices
)
SELECT link, missing_id, count(*) AS referring_rows
FROM links ANTI JOIN targets USING (link, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
