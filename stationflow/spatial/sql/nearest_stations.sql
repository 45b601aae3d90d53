-- uses: station_spots
WITH pairs AS (
    SELECT a.stationId, b.stationId AS neighbourId, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))) AS distance_km
    FROM station_spots a
    JOIN station_spots b ON a.stationId <> b.stationId
)
SELECT
    stationId,
    (row_number() OVER (PARTITION BY stationId ORDER BY round(distance_km, 6), neighbourId))::INTEGER AS place,
    neighbourId,
    distance_km
FROM pairs
QUALIFY place <= 3
