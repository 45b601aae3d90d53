-- Every observation record with its time and readings, and the day that its run asked for.
-- uses: records
SELECT
    *,
    run_ts::DATE - 1 AS day_asked,
    record ->> 'station' AS station,
    regexp_extract(station, '[^/]*$') AS stationId,
    CASE WHEN regexp_full_match(record ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN make_timestamp(epoch_us(TRY_CAST(record ->> 'timestamp' AS TIMESTAMPTZ)))
    END AS observationTime,
    TRY_CAST((record -> '$.elevation.value')::VARCHAR AS DOUBLE) AS elevationInMeter,
    TRY_CAST((record -> '$.temperature.value')::VARCHAR AS DOUBLE) AS tempInDegC,
    TRY_CAST((record -> '$.windSpeed.value')::VARCHAR AS DOUBLE) AS windSpeedInKmpH,
    TRY_CAST((record -> '$.relativeHumidity.value')::VARCHAR AS DOUBLE) AS relHumidityInPct
FROM records
WHERE endpoint = 'observation'
