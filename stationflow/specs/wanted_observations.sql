-- The observation records of a run's listed stations that fall on the day it asked for.
-- uses: station_records, observation_records
SELECT o.*
FROM observation_records o
SEMI JOIN station_records s ON s.run_ts = o.run_ts AND s.stationIdentifier = o.request_key
WHERE o.observationTime::DATE = o.day_asked
