-- uses: station_records
SELECT
    stationIdentifier, name, county, timeZone, record ->> 'provider' AS provider,
    CASE WHEN json_type(record, '$.automated') = 'BOOLEAN' THEN (record ->> 'automated')::BOOLEAN END AS automated,
    ingestionDatetime
FROM station_records
UNION ALL
SELECT station_identifier, name, county, time_zone, NULL, NULL, make_timestamp(epoch_us(ingestion_datetime))
FROM landed_stations
