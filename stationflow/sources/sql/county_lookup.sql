-- uses: linked_counties
SELECT
    run_ts, request_key, response_id, pos,
    record ->> 'id' AS id, record ->> 'name' AS name, record ->> 'state' AS state,
    record ->> 'forecastOffice' AS forecastOffice
FROM linked_counties
