-- uses: due_records
SELECT
    attempts.*,
    coalesce(record_rejects, 0) AS record_rejects,
    coalesce(records, 0) AS records,
    coalesce(landed_records, 0) AS landed_records
FROM (
    SELECT
        run_ts, endpoint, count(DISTINCT url) AS requests, count(*) - requests AS retries,
        count(*) FILTER (status IS DISTINCT FROM 200) AS status_rejects,
        count(*) FILTER (status = 200 AND doc IS NULL) AS body_rejects
    FROM responses
    GROUP BY run_ts, endpoint
) attempts
LEFT JOIN (
    SELECT run_ts, endpoint, count(*) - count(record) AS record_rejects, count(record) AS records FROM elements GROUP BY ALL
) USING (run_ts, endpoint)
LEFT JOIN (SELECT run_ts, endpoint, count(*) AS landed_records FROM due_records GROUP BY ALL) USING (run_ts, endpoint)
