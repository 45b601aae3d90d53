-- The county records that a station record of the same run links to.
-- uses: station_records
SELECT c.*
FROM records c
SEMI JOIN station_records s ON s.run_ts = c.run_ts AND right(s.county, 6) = c.request_key
WHERE c.endpoint = 'county'
