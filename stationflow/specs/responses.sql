-- The responses of all endpoints. doc is the body if the status is 200 and the body a JSON object.
SELECT
    * REPLACE (make_timestamp(epoch_us(run_ts)) AS run_ts),
    CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
FROM (
    SELECT 'station' AS endpoint, * FROM station_responses
    UNION ALL SELECT 'county', * FROM county_responses
    UNION ALL SELECT 'office', * FROM office_responses
    UNION ALL SELECT 'observation', * FROM observation_responses
)
