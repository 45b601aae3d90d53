-- uses: located_elements
WITH seen AS (
    SELECT stationId, run_ts, lon, lat
    FROM located_elements
    QUALIFY row_number() OVER (PARTITION BY stationId, run_ts ORDER BY lon, lat) = 1
),
steps AS (
    SELECT
        stationId, lag(run_ts) OVER listing AS previous_run_ts, run_ts,
        lag(lon) OVER listing AS old_lon, lag(lat) OVER listing AS old_lat, lon AS new_lon, lat AS new_lat
    FROM seen
    WINDOW listing AS (PARTITION BY stationId ORDER BY run_ts)
)
SELECT *, 2 * 6371 * asin(sqrt(least(1,
    sin(radians(new_lat - old_lat) / 2) ^ 2
    + cos(radians(old_lat)) * cos(radians(new_lat)) * sin(radians(new_lon - old_lon) / 2) ^ 2
))) AS distance_km
FROM steps
WHERE old_lon <> new_lon OR old_lat <> new_lat
