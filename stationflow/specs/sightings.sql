-- Each appearance of a station id in the landed snapshot (run_ts is null) or in a run's listing.
-- uses: station_records
SELECT id, run_ts, seen_at, nullif(name, '') AS name, right(nullif(county, ''), 6) AS countyId
FROM (
    SELECT stationIdentifier AS id, run_ts, ingestionDatetime AS seen_at, name, county FROM station_records
    UNION ALL
    SELECT station_identifier, NULL, make_timestamp(epoch_us(ingestion_datetime)), name, county FROM landed_stations
)
WHERE id <> ''
