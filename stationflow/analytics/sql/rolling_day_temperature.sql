-- uses: series
SELECT
    *, count(*) OVER w AS points_24h,
    min(tempInDegC) OVER w AS min_24h, max(tempInDegC) OVER w AS max_24h, avg(tempInDegC) OVER w AS mean_24h
FROM series
WINDOW w AS (PARTITION BY stationId ORDER BY epoch_us(observationTime) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
