-- uses: linked_counties
SELECT DISTINCT run_ts, right(record ->> 'forecastOffice', 3) AS request_key
FROM linked_counties
WHERE (record ->> 'forecastOffice') <> ''
