WITH pairs AS (
    SELECT regexp_extract(station, '[^/]*$') AS whole_id, right(station, 5) AS cut_id, count(*) AS observations
    FROM landed_observations WHERE station IS NOT NULL GROUP BY ALL
),
listed AS (SELECT station_identifier FROM landed_stations WHERE station_identifier IS NOT NULL)
SELECT
    *,
    whole_id IN (SELECT * FROM listed) AS whole_listed,
    CASE WHEN whole_id = cut_id THEN 'intact' WHEN cut_id IN (SELECT * FROM listed) THEN 'misattributed' ELSE 'lost' END
        AS outcome
FROM pairs
