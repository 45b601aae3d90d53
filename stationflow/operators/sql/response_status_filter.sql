-- uses: responses
SELECT endpoint, response_id, run_ts, request_key, url FROM responses WHERE status = 200
