-- uses: series
WITH RECURSIVE survivors AS (
    SELECT 0 AS pass, stationId, tempInDegC FROM series
    UNION ALL
    SELECT pass + 1, stationId, tempInDegC
    FROM survivors
    WHERE pass < 10
    WINDOW w AS (PARTITION BY stationId)
    QUALIFY abs(tempInDegC - avg(tempInDegC) OVER w) <= 3 * stddev_pop(tempInDegC) OVER w + 0.000001
),
passes AS (
    SELECT stationId, pass, count(*) AS size, avg(tempInDegC) AS mean, stddev_pop(tempInDegC) AS spread
    FROM survivors GROUP BY ALL
)
SELECT
    stationId, max(size) AS points, min(size) AS kept, (count(DISTINCT size) - 1)::INTEGER AS rounds,
    arg_max(mean, pass) AS mean_temp, arg_max(spread, pass) AS stddev_temp
FROM passes
GROUP BY stationId
