-- uses: linked_offices
SELECT run_ts, request_key, response_id, pos, record ->> 'id' AS id, record ->> 'name' AS name FROM linked_offices
