-- uses: station_records
SELECT
    nullif(stationIdentifier, '') AS stationIdentifier, nullif(name, '') AS name, nullif(county, '') AS county,
    nullif(timeZone, '') AS timeZone, ingestionDatetime
FROM station_records
QUALIFY run_ts = max(run_ts) OVER ()
