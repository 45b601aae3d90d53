-- uses: reports
WITH pauses AS (
    SELECT
        stationId,
        lag(observationTime) OVER (PARTITION BY stationId ORDER BY observationTime) AS gap_start,
        observationTime AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS pause
    FROM (SELECT DISTINCT stationId, observationTime FROM reports)
),
usual AS (
    SELECT stationId, list(pause ORDER BY pause)[(count(*) + 1) // 2] AS usual_pause
    FROM pauses WHERE pause IS NOT NULL GROUP BY stationId
)
SELECT stationId, gap_start, gap_end, pause / 1e6 AS gap_seconds, usual_pause / 1e6 AS usual_seconds
FROM pauses JOIN usual USING (stationId)
WHERE pause > 3 * usual_pause AND pause > 3600e6
