-- uses: linked_offices, wanted_observations
SELECT entity, nullif(record_id, '') AS record_id, observationTime, date_trunc('second', run_ts) AS ingestionDatetime
FROM (
    SELECT run_ts, 'observation' AS entity, station AS record_id, observationTime FROM wanted_observations
    UNION ALL SELECT run_ts, 'station', stationIdentifier, NULL FROM station_records
    UNION ALL SELECT run_ts, 'county', record ->> 'id', NULL FROM linked_counties
    UNION ALL SELECT run_ts, 'office', record ->> 'id', NULL FROM linked_offices
)
QUALIFY run_ts = max(run_ts) OVER (PARTITION BY entity, observationTime::DATE)
