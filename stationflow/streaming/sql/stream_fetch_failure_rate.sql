WITH placed AS (
    SELECT
        status,
        time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(fetched_at))) - to_minutes(unnest([0, 5])) AS window_start
    FROM observation_responses
)
SELECT
    window_start,
    count(*) AS attempts,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL) AS timeouts,
    failures / attempts AS failure_rate
FROM placed
GROUP BY window_start
