-- The field names of the first record of each endpoint and run.
-- uses: records
SELECT endpoint, run_ts, json_keys(record) AS header
FROM records
QUALIFY row_number() OVER (PARTITION BY endpoint, run_ts ORDER BY request_key, response_id, pos) = 1
