-- uses: station_spots, observations
WITH reach AS (
    SELECT stationId, x::INTEGER AS grid_x, y::INTEGER AS grid_y, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(y / 4 - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(y / 4)) * sin(radians(x / 4 - lon) / 2) ^ 2
    ))) AS km
    FROM station_spots, range(-360, 361) AS parallels(y), range(-720, 720) AS meridians(x)
    WHERE abs(y / 4 - lat) < 0.5 AND km <= 50
),
means AS (
    SELECT stationId, obs_date, avg(tempInDegC) AS mean
    FROM observations
    WHERE obs_date IS NOT NULL AND tempInDegC IS NOT NULL
    GROUP BY ALL
)
SELECT
    obs_date, grid_x, grid_y, count(*) AS stations,
    sum(mean / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS mean_temp
FROM means
JOIN reach USING (stationId)
GROUP BY ALL
