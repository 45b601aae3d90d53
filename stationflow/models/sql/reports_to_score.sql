-- The temperature reports that get a score, and whether the feed flagged them.
-- uses: reports
SELECT
    stationId, observationTime, max(reading) AS tempInDegC,
    count(*) FILTER (qualityControl IN ('Q', 'X')) > 0 AS flagged
FROM reports JOIN cells ON cell = temperature
WHERE reading IS NOT NULL AND observationTime >= '2025-07-08'
GROUP BY ALL
