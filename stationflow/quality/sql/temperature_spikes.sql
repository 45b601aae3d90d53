-- uses: series
SELECT *, lag(tempInDegC) OVER w AS previous_temp, lead(tempInDegC) OVER w AS next_temp
FROM series
WINDOW w AS (PARTITION BY stationId ORDER BY observationTime)
QUALIFY lag(observationTime) OVER w >= observationTime - INTERVAL 3 HOUR
    AND lead(observationTime) OVER w <= observationTime + INTERVAL 3 HOUR
    AND (
        round(tempInDegC - greatest(previous_temp, next_temp), 6) > 8
        OR round(least(previous_temp, next_temp) - tempInDegC, 6) > 8
    )
