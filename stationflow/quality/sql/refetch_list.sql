-- uses: station_records
WITH requests AS (
    SELECT run_ts, request_key AS stationId, url, count(doc) = 0 AS failed, count(*) AS attempts
    FROM responses WHERE endpoint = 'observation' GROUP BY ALL
)
SELECT
    run_ts,
    stationId,
    CASE WHEN count(url) = 0 THEN 'not_requested' ELSE 'failed' END AS cause,
    count(*) FILTER (failed) AS failed_requests,
    coalesce(sum(attempts) FILTER (failed), 0)::BIGINT AS failed_attempts
FROM (SELECT DISTINCT run_ts, stationIdentifier AS stationId FROM station_records WHERE stationIdentifier <> '')
LEFT JOIN requests USING (run_ts, stationId)
GROUP BY run_ts, stationId
HAVING count(url) = 0 OR bool_or(failed)
