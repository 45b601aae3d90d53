-- uses: series
SELECT stationId, min(observationTime) AS run_start, max(observationTime) AS run_end, count(*) AS points, tempInDegC
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY stationId ORDER BY observationTime)
            - row_number() OVER (PARTITION BY stationId, tempInDegC ORDER BY observationTime) AS run
    FROM series
)
GROUP BY stationId, tempInDegC, run
HAVING points >= 6 AND run_end >= run_start + INTERVAL 3 HOUR
