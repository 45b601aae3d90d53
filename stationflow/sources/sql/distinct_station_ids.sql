-- uses: station_records
SELECT DISTINCT run_ts, stationIdentifier AS request_key FROM station_records WHERE stationIdentifier <> ''
