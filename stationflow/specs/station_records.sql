-- Every station record with its fields.
-- uses: records
SELECT
    *,
    record ->> 'stationIdentifier' AS stationIdentifier,
    record ->> 'name' AS name,
    record ->> 'county' AS county,
    record ->> 'timeZone' AS timeZone
FROM records
WHERE endpoint = 'station'
