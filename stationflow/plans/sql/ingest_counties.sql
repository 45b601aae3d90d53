-- uses: linked_counties
SELECT
    nullif(record ->> 'id', '') AS id, nullif(record ->> 'name', '') AS name, nullif(record ->> 'state', '') AS state,
    nullif(record ->> 'forecastOffice', '') AS forecastOffice, ingestionDatetime
FROM linked_counties
QUALIFY run_ts = max(run_ts) OVER ()
