-- uses: station_records
SELECT run_ts, request_key, response_id, pos, stationIdentifier, name, county, timeZone FROM station_records
