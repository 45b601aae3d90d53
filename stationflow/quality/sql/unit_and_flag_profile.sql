-- uses: measurements
SELECT
    quantity, coalesce(unitCode, 'none') AS unitCode, coalesce(qualityControl, 'none') AS qualityControl,
    count(*) AS cells, count(reading) AS readings, min(reading) AS min_value, max(reading) AS max_value,
    count(DISTINCT stationId) AS stations
FROM measurements
GROUP BY ALL
