-- uses: station_records, observation_records
WITH stations AS (
    SELECT * FROM station_records
    WHERE request_key IN ('CA', 'AZ')
    QUALIFY row_number() OVER (PARTITION BY run_ts ORDER BY stationIdentifier NULLS LAST, response_id, pos) <= 50
),
counties AS (
    SELECT c.* FROM records c
    SEMI JOIN stations s ON s.run_ts = c.run_ts AND right(s.county, 6) = c.request_key
    WHERE c.endpoint = 'county'
),
offices AS (
    SELECT o.* FROM records o
    SEMI JOIN counties c ON c.run_ts = o.run_ts AND right(c.record ->> 'forecastOffice', 3) = o.request_key
    WHERE o.endpoint = 'office'
),
newest AS (
    SELECT o.* FROM observation_records o
    SEMI JOIN stations s ON s.run_ts = o.run_ts AND s.stationIdentifier = o.request_key
    WHERE o.observationTime::DATE = o.day_asked
    QUALIFY row_number() OVER (PARTITION BY o.run_ts, o.request_key ORDER BY o.observationTime DESC) <= 200
)
SELECT run_ts, 'observation' AS entity, request_key AS record_id, observationTime FROM newest
UNION ALL SELECT run_ts, 'station', nullif(stationIdentifier, ''), NULL FROM stations
UNION ALL SELECT run_ts, 'county', nullif(record ->> 'id', ''), NULL FROM counties
UNION ALL SELECT run_ts, 'office', nullif(record ->> 'id', ''), NULL FROM offices
