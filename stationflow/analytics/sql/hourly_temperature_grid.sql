-- uses: series
WITH pairs AS (
    SELECT *, lead(observationTime) OVER w AS next_time, lead(tempInDegC) OVER w AS next_temp
    FROM series
    WINDOW w AS (PARTITION BY stationId ORDER BY observationTime)
),
hours AS (
    SELECT *, unnest(range(date_trunc('hour', observationTime) + INTERVAL 1 HOUR, next_time, INTERVAL 1 HOUR)) AS grid_time
    FROM pairs
    WHERE next_time <= observationTime + INTERVAL 6 HOUR
)
SELECT stationId, observationTime AS grid_time, tempInDegC, false AS interpolated
FROM series
WHERE observationTime = date_trunc('hour', observationTime)
UNION ALL
SELECT
    stationId,
    grid_time,
    tempInDegC + (next_temp - tempInDegC) * epoch_us(grid_time - observationTime) / epoch_us(next_time - observationTime),
    true
FROM hours
