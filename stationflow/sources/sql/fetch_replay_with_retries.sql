WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY run_ts, url ORDER BY response_id) AS attempt,
        count(*) OVER (PARTITION BY run_ts, url) AS available,
        status IS NULL OR status = 429 OR status BETWEEN 500 AND 599 AS retried
    FROM observation_responses
)
SELECT
    make_timestamp(epoch_us(run_ts)) AS run_ts, url, (CASE WHEN retried THEN 3 ELSE attempt END)::INTEGER AS attempts,
    response_id, status, reason, length(body)::INTEGER AS body_length, coalesce(status = 200, false) AS accepted
FROM numbered
WHERE NOT retried OR attempt = least(3, available)
QUALIFY attempt = min(attempt) OVER (PARTITION BY run_ts, url)
