-- uses: records
WITH RECURSIVE stored AS (
    SELECT
        * EXCLUDE (body, doc),
        doc ->> '$.pagination.next' AS link,
        row_number() OVER (request ORDER BY response_id) AS turn,
        count(*) OVER request AS turns
    FROM responses
    WINDOW request AS (PARTITION BY endpoint, run_ts, url)
),
attempts AS (
    SELECT *
    FROM stored
    JOIN range(1, 4) AS tries(attempt) ON turn = least(attempt, turns)
    QUALIFY attempt <= coalesce(
        min(attempt) FILTER (status <> 429 AND status NOT BETWEEN 500 AND 599) OVER (PARTITION BY endpoint, run_ts, url), 3
    )
),
first_pages AS (
    SELECT DISTINCT endpoint, run_ts, request_key, url
    FROM stored page
    ANTI JOIN stored other ON other.endpoint = page.endpoint AND other.run_ts = page.run_ts AND other.link = page.url
),
named_keys AS (
    SELECT endpoint, response_id, 'observation' AS asks, record ->> 'stationIdentifier' AS request_key
    FROM records WHERE endpoint = 'station'
    UNION SELECT endpoint, response_id, 'county', right(record ->> 'county', 6) FROM records WHERE endpoint = 'station'
    UNION SELECT endpoint, response_id, 'office', right(record ->> 'forecastOffice', 3) FROM records WHERE endpoint = 'county'
),
leads AS (
    SELECT run_ts, endpoint, url, endpoint AS next_endpoint, link AS next_url FROM attempts WHERE link IS NOT NULL
    UNION
    SELECT a.run_ts, a.endpoint, a.url, f.endpoint, f.url
    FROM attempts a
    JOIN named_keys k USING (endpoint, response_id)
    JOIN first_pages f ON f.endpoint = k.asks AND f.run_ts = a.run_ts AND f.request_key = k.request_key
),
fetched AS (
    SELECT run_ts, endpoint, url FROM first_pages WHERE endpoint = 'station'
    UNION
    SELECT run_ts, next_endpoint, next_url FROM fetched JOIN leads USING (run_ts, endpoint, url)
)
SELECT
    run_ts, endpoint, url,
    coalesce(attempt, 1)::INTEGER AS attempt,
    CASE WHEN response_id IS NULL THEN 404 ELSE status END AS status,
    coalesce(found, 0) AS records
FROM fetched
LEFT JOIN attempts USING (run_ts, endpoint, url)
LEFT JOIN (SELECT endpoint, response_id, count(*) AS found FROM records GROUP BY ALL) USING (endpoint, response_id)
