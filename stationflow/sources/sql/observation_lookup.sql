-- uses: wanted_observations
SELECT run_ts, request_key, response_id, pos, station, observationTime, record ->> 'textDescription' AS textDescription
FROM wanted_observations
